"""Encode text to SentencePiece ids and decode it back, matching the sentencepiece library.

Both directions run in a single pass without a shuffle. Each task processes a few megabytes of text
at a time, and applies BPE merges once per distinct word in that chunk.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starsieve.functions.text import quoted
from starsieve.llm.arrays import (
    get_bytes_and_offsets,
    list_lengths,
    list_values,
    lengths_to_offsets,
    to_list_array,
)
from starsieve.llm.expressions import text_or_empty
from starsieve.llm.pieces.merging import merge_words
from starsieve.llm.pieces.rules import (
    pack_byte_pairs,
    select_leftmost_matches,
    apply_replacements,
    to_binary,
)
from starsieve.llm.pieces.vocabulary import REPLACEMENT_CHAR, SPACE_SYMBOL, Vocabulary
from starsieve.workspace import ship_package

# Target number of text bytes, or ids, per chunk. A longer text is never split across chunks.
CHUNK_SIZE = 4 << 20

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def normalize(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Apply the model's normalization: map characters, collapse spaces and add a prefix space."""
    is_empty = pc.equal(texts, "")
    texts = apply_replacements(texts, vocabulary.rewriting)
    if vocabulary.squeezes_spaces:
        texts = pc.replace_substring_regex(pc.ascii_ltrim(texts, " "), "  +", " ")
    texts = pc.replace_substring(texts, SPACE_SYMBOL, " ")
    if vocabulary.adds_prefix:
        texts = pc.if_else(is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " "))
    return pc.ascii_rtrim(texts, " ") if vocabulary.squeezes_spaces else texts


def _find_word_boundaries(
    vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the offsets of *words*: added symbols, and spans whose edges no piece can cross."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = vocabulary.joinable.take(pack_byte_pairs(data))
    if vocabulary.added:
        starts, ends, _ = select_leftmost_matches(
            vocabulary.added.longest(data, bounds)
        )
        toggles = np.zeros(len(is_continuation), bool)
        toggles[starts] = True
        toggles[ends] ^= True
        is_continuation |= np.logical_xor.accumulate(toggles)
        is_continuation[starts] = is_continuation[ends] = False
    is_continuation[bounds] = False
    return np.flatnonzero(~is_continuation)


def _word_ids(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    merged_ids = to_list_array(
        *merge_words(vocabulary, *vocabulary.symbols(*get_bytes_and_offsets(words)))
    )
    if not vocabulary.added:
        return merged_ids
    added_ids = to_list_array(vocabulary.added_ids, np.ones_like(vocabulary.added_ids))
    return pc.coalesce(
        added_ids.take(pc.index_in(words, vocabulary.added.replacements)), merged_ids
    )


def _collapse_repeats(lists: pa.Array, piece_id: int) -> pa.Array:
    """Collapse each run of ``piece_id`` within a list to a single id."""
    ids = list_values(lists)
    bounds = lengths_to_offsets(list_lengths(lists))
    is_repeat = np.zeros(len(ids) + 1, bool)
    is_repeat[1:-1] = (ids[1:] == piece_id) & (ids[:-1] == piece_id)
    is_repeat[bounds] = False
    keep_indices = np.flatnonzero(~is_repeat[:-1])
    return to_list_array(ids[keep_indices], np.diff(keep_indices.searchsorted(bounds)))


def encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode each text to ids. Without byte fallback, a run of unknown characters yields one id."""
    data, text_bounds = get_bytes_and_offsets(normalize(vocabulary, texts))
    word_bounds = _find_word_boundaries(vocabulary, data, text_bounds)
    words = to_binary(data, word_bounds).dictionary_encode()
    ids_by_word = _word_ids(vocabulary, words.dictionary).take(words.indices)
    first_word_indices = word_bounds.searchsorted(text_bounds)
    ids = pa.ListArray.from_arrays(
        ids_by_word.offsets.take(first_word_indices), ids_by_word.values
    )
    return (
        ids
        if vocabulary.unknown_id is None
        else _collapse_repeats(ids, vocabulary.unknown_id)
    )


def _find_leading_positions(is_silent: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each list's positions up to and including the first where ``is_silent`` is false."""
    silent = np.flatnonzero(is_silent)
    non_silent = np.flatnonzero(np.append(~is_silent, True))
    first_non_silent = non_silent[non_silent.searchsorted(bounds[:-1])]
    leading = silent[
        silent < first_non_silent[bounds.searchsorted(silent, side="right") - 1]
    ]
    return np.concatenate([leading, first_non_silent[first_non_silent < bounds[1:]]])


def decode(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    """Decode each list of ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
    ids = (
        pc.list_flatten(lists)
        .fill_null(-1)
        .to_numpy(zero_copy_only=False, writable=True)
    )
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary.size:
        raise ValueError(f"ids must lie between 0 and {vocabulary.size - 1}")
    bounds = lengths_to_offsets(list_lengths(lists))
    # A multi-byte character cannot span a BOS or EOS id.
    after_control = np.flatnonzero(vocabulary.is_control[ids[:-1]]) + 1
    ids[_find_leading_positions(vocabulary.is_silent[ids], bounds)] += vocabulary.size
    if vocabulary.unknown_id is None:
        ids[
            after_control[np.isin(ids[after_control], vocabulary.byte_ids[0x80:0xC0])]
        ] = (2 * vocabulary.size)
    data, offsets = get_bytes_and_offsets(vocabulary.surfaces.take(ids))
    raw_texts = to_binary(data, offsets[bounds])
    with suppress(pa.ArrowInvalid):
        return raw_texts.cast(pa.string())
    escaped = (text.decode(errors="surrogateescape") for text in raw_texts.to_pylist())
    return pa.array([_ESCAPED_BYTE.sub(REPLACEMENT_CHAR, text) for text in escaped])


def _apply_conversions(
    df: DataFrame,
    source_column: str,
    value: str,
    added: Mapping[str, tuple[str, Callable[[Vocabulary, pa.Array], pa.Array]]],
    vocabulary: Vocabulary,
) -> DataFrame:
    """Replace ``source_column`` with the ``added`` columns, each derived from the previous one."""
    ship_package(df.sparkSession)
    # Safe to broadcast: the size depends only on the model, about 2 MB for 32,000 pieces.
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary)
    chunk_size = CHUNK_SIZE
    replaced_columns = {name.lower() for name in (source_column, *added)}
    passthrough_columns = [
        name for name in df.columns if name.lower() not in replaced_columns
    ]

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(len(passthrough_columns))
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            chunk_ids = (
                np.cumsum(length_fn(values).to_numpy(), dtype=np.int64) // chunk_size
            )
            for start, size in zip(
                *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
            ):
                columns = batch.slice(start, size).columns
                for _, conversion in added.values():
                    columns.append(conversion(broadcast_vocabulary.value, columns[-1]))
                del columns[len(passthrough_columns)]
                yield pa.record_batch(columns, [*batch.schema.names[:-1], *added])

    # Use temporary positional aliases, because ``mapInArrow`` fails on column names with dots.
    aliased = df.selectExpr(
        *(
            f"{expr} AS c{i}"
            for i, expr in enumerate([*map(quoted, passthrough_columns), value])
        )
    )
    added_schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, (data_type, _) in added.items())
    )
    schema = StructType([*aliased.schema[:-1], *added_schema])
    return aliased.mapInArrow(convert_batches, schema).toDF(
        *passthrough_columns, *added
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", decoded: bool = False
) -> DataFrame:
    """Replace the text column with the ``ids`` of the whole text, without BOS or EOS ids.

    If ``decoded`` is set, a column of that name holds the round-tripped text. It differs from the
    input only where the model normalises the text, cannot represent it, or finds its own space
    symbol in it. Null or empty text yields no ids, and texts and words may have any length. Among
    pairs with equal scores, the leftmost is merged first. Rows are encoded independently, including
    duplicates, and empty input yields an empty result. Other columns are preserved unless their
    names collide with the output columns.
    """
    conversions = {"ids": ("array<int>", encode)} | (
        {"decoded": ("string", decode)} if decoded else {}
    )
    return _apply_conversions(docs, text, text_or_empty(text), conversions, vocabulary)


def decode_ids(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Replace the ids column with the decoded ``text``, which is empty for a null or empty list.

    BOS and EOS ids produce no output, and a null or out-of-vocabulary id fails the job.
    """
    ids_expr = f"coalesce(CAST({quoted(ids)} AS array<int>), array())"
    return _apply_conversions(
        df, ids, ids_expr, {"text": ("string", decode)}, vocabulary
    )
