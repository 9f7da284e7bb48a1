"""Tokenization and sentence boundary detection for whole documents."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starsieve.llm.arrays import (
    get_bytes_and_offsets,
    list_lengths,
    list_values,
    lengths_to_offsets,
    release_memory,
    split_words,
    iter_text_chunks,
    to_list_array,
)
from starsieve.workspace import ship_package

ID_BYTES = 4

_ID_LIST_TYPE = pa.list_(pa.uint32())
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["')\]»”’]*$"""
_CHUNK_BYTES = 4 << 20
_WORD_BATCH_SIZE = 4096
_WORDS_PER_LINE = 128
_SEPARATOR = "^"
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]?$"
_STEM_PROBE = ["Ends.", "THE,", "Café;", "a:", "Über!", "isn?", "Word"]
_REMEMBERED_BYTES = 48 << 20
_SPACING_PROBE = " It's 12 o'clock,  café\tends.\n\nA b ! ? "


def _ids_to_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive runs of ids into binary values of little-endian uint32."""
    offsets = lengths_to_offsets(lengths) * ID_BYTES
    data = ids.astype("<u4", copy=False)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two entries: its lowercased stem and any trailing punctuation mark.

    A word that does not match ``_PLAIN_WORD_PATTERN`` is kept unchanged as the first entry.
    """
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    stems = pc.if_else(
        is_plain, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
    )
    has_punctuation = pc.less(pc.binary_length(stems), pc.binary_length(words))
    punctuation = pc.if_else(has_punctuation, pc.utf8_slice_codeunits(words, -1), "")
    return pa.concat_arrays([stems, punctuation]).take(
        np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    )


class CachingEncoder:
    """Tokenizer wrapper with a per-word LRU cache, used if the tokenizer discards whitespace.

    If the tokenizer is also case-insensitive and splits off trailing punctuation, "Word," reuses
    the cache entry for "word".
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.large_binary())
        self._drops_spacing = self._agree(
            [_SPACING_PROBE], pa.array(_SPACING_PROBE.split())
        )
        self._shares_stems = self._agree(
            _STEM_PROBE, _split_trailing_punctuation(pa.array(_STEM_PROBE))
        )
        # An added token could match only one casing of a word, or include its punctuation.
        self._shares_stems &= not any(
            token.content.rstrip(_PUNCTUATION).isalpha()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._separator_ids = self._tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids

    def _agree(self, texts: list[str], parts: pa.Array) -> bool:
        text_ids, part_ids = (
            get_bytes_and_offsets(self._ask(inputs))[0]
            for inputs in (pa.array(texts), parts)
        )
        return np.array_equal(text_ids, part_ids)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[pa.Array, pa.Array]:
        """Return each text's ids plus ``end_id`` as bytes, and its sentence-end token offsets."""
        encode_fn = self._encode_words if self._drops_spacing else self._encode_texts
        ids, offsets, sentence_ends = encode_fn(texts)
        text_indices = np.searchsorted(offsets, sentence_ends, side="right") - 1
        is_interior = sentence_ends > offsets[text_indices]
        relative_ends = (sentence_ends - offsets[text_indices])[is_interior].astype(
            np.int32
        )
        return (
            _ids_to_binary(
                np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
            ).cast(pa.binary()),
            to_list_array(
                relative_ends,
                np.bincount(text_indices[is_interior], minlength=len(texts)),
            ),
        )

    def _encode_texts(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened ids, the text offsets into them, and the sentence-end offsets."""
        ids, token_texts = [], []
        for text in texts.to_pylist():
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids.append(encoding.ids)
            token_texts += [text[start:stop] for start, stop in encoding.offsets]
        id_lists = pa.array(ids, _ID_LIST_TYPE)
        is_sentence_end = pc.match_substring_regex(
            pa.array(token_texts, pa.string()), _SENTENCE_END_PATTERN
        )
        return (
            list_values(id_lists),
            lengths_to_offsets(list_lengths(id_lists)),
            np.flatnonzero(is_sentence_end) + 1,
        )

    def _encode_words(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``_encode_texts``, but build the result from the ids of the distinct words."""
        words, text_indices = split_words(texts.cast(pa.string()))
        data, offsets = get_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        offsets = offsets // ID_BYTES
        is_sentence_end = pc.match_substring_regex(
            words.dictionary, _SENTENCE_END_PATTERN
        ).take(words.indices)
        first_word_indices = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return (
            data.view("<u4"),
            offsets[first_word_indices],
            offsets[np.flatnonzero(is_sentence_end) + 1],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if not self._shares_stems:
            return self._recall(words)
        parts = _split_trailing_punctuation(words).dictionary_encode()
        data, offsets = get_bytes_and_offsets(
            self._recall(parts.dictionary).take(parts.indices)
        )
        return _ids_to_binary(data.view("<u4"), np.diff(offsets[::2]) // ID_BYTES)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the ids of distinct words via the cache, evicting least recently used entries."""
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        new_ids = self._ask_in_lines(words.filter(is_miss))
        ids = pa.concat_arrays([self._word_ids, *new_ids]).take(cache_indices)
        cached_words = pa.concat_arrays([words, self._words.filter(word_indices < 0)])
        cached_ids = pa.concat_arrays([ids, self._word_ids.filter(word_indices < 0)])
        cumulative_bytes = (
            get_bytes_and_offsets(cached_words)[1]
            + get_bytes_and_offsets(cached_ids)[1]
        )
        n_retained = int(np.searchsorted(cumulative_bytes[1:], _REMEMBERED_BYTES))
        self._words, self._word_ids = cached_words[:n_retained], cached_ids[:n_retained]
        return ids

    def _ask_in_lines(self, words: pa.Array) -> Iterator[pa.Array]:
        """Like ``_ask``, but join words into delimited lines to amortize the per-call overhead.

        Falls back to word-by-word encoding for a line whose words produce the separator's id.
        """
        word_strings = words.to_numpy(zero_copy_only=False)
        delimiter = f" {_SEPARATOR} "
        for start in range(0, len(words), _WORDS_PER_LINE):
            line = word_strings[start : start + _WORDS_PER_LINE]
            if len(self._separator_ids) == 1:
                text = delimiter.join(line) + delimiter
                [encoding] = self._tokenizer.encode_batch_fast(
                    [text], add_special_tokens=False
                )
                ids = np.array(encoding.ids, np.uint32)
                is_separator = ids == self._separator_ids[0]
                if len(word_ends := np.flatnonzero(is_separator)) == len(line):
                    yield _ids_to_binary(
                        ids[~is_separator], np.diff(word_ends, prepend=-1) - 1
                    )
                    continue
            yield self._ask(words.slice(start, len(line)))

    def _ask(self, texts: pa.Array) -> pa.Array:
        id_batches = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _WORD_BATCH_SIZE):
            batch = texts[start : start + _WORD_BATCH_SIZE].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        id_lists = pa.concat_arrays(id_batches)
        return _ids_to_binary(list_values(id_lists), list_lengths(id_lists))


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    """Return this Python worker's encoder, single-threaded since Spark runs one task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return CachingEncoder(definition)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Replace the ``text`` column with ``token_bytes`` and ``sentence_ends``.

    ``token_bytes`` holds the ids of the whole text followed by ``end_id``, as little-endian uint32.
    Null text is treated as empty. ``tokenizer_file`` is in the JSON format of the ``tokenizers``
    library; it is read on the driver and broadcast to the executors.
    """
    ship_package(docs.sparkSession)
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = _get_worker_encoder(broadcast_definition.value)
            remaining = batch.drop_columns("text")
            for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                ids, sentence_ends = encoder.encode(texts, end_id)
                rows = remaining.slice(0, len(texts))
                remaining = remaining.slice(len(texts))
                yield rows.append_column("token_bytes", ids).append_column(
                    "sentence_ends", sentence_ends
                )
                release_memory()

    passthrough_ddl = docs.drop("text").schema.toDDL()
    return docs.mapInArrow(
        encode_batches,
        f"{passthrough_ddl}, token_bytes binary, sentence_ends array<int>",
    )
