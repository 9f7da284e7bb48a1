"""The phrase occurrence relation for one *block* of a few megabytes of text.

Rows are (position, phrase), sorted by position. Positions number the words in the block and skip a
value between text segments, so a single integer orders by segment and by offset within it, and two
occurrences are adjacent in a segment if and only if their positions differ by 1. A phrase is an
index into the block's *groups* table, which holds its key (``head``, ``tail``) and its block-local
``count``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsieve.llm.arrays import factorize, get_bytes_and_offsets, lengths_to_offsets

_IS_PHRASE_BOUNDARY = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD_BYTE = ~_IS_PHRASE_BOUNDARY & ~np.isin(np.arange(256), list(b" \t"))


class PhraseOccurrences(NamedTuple):
    position: np.ndarray
    phrase: np.ndarray
    groups: pa.Table


def factorize_pairs(
    head: pa.DictionaryArray, tail: pa.DictionaryArray
) -> tuple[np.ndarray, pa.Table]:
    """Return an integer code for each (head, tail) pair, and the table of distinct pairs."""
    n_tails = max(len(tail.dictionary), 1)
    unique_pairs, codes = factorize(
        head.indices.to_numpy().astype(np.int64) * n_tails + tail.indices
    )
    head_indices, tail_indices = np.divmod(unique_pairs, n_tails)
    keys = {
        "head": head.dictionary.take(head_indices),
        "tail": tail.dictionary.take(tail_indices),
    }
    return codes, pa.table(keys)


def _build_occurrences(
    position: np.ndarray, head: pa.DictionaryArray, tail: pa.DictionaryArray
) -> PhraseOccurrences:
    phrase, keys = factorize_pairs(head, tail)
    counts = np.bincount(phrase, minlength=len(keys)).astype(np.int32)
    return PhraseOccurrences(
        position, phrase, keys.append_column("count", pa.array(counts))
    )


def find_word_occurrences(languages: pa.Array, texts: pa.Array) -> PhraseOccurrences:
    """Return unigram occurrences, keyed by language and ASCII-lowercased word."""
    texts = pc.binary_replace_slice(pc.ascii_lower(texts), 0, 0, "\n")
    data, text_starts = get_bytes_and_offsets(texts)
    in_word = _IS_WORD_BYTE[data]
    starts, stops = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    offsets = lengths_to_offsets(stops - starts).astype(np.int32)
    buffers = map(pa.py_buffer, (offsets, data.compress(in_word)))
    words = pa.StringArray.from_buffers(len(starts), *buffers).dictionary_encode()

    position_deltas = np.ones(len(starts) + 1, np.int64)
    position_deltas[starts.searchsorted(np.flatnonzero(_IS_PHRASE_BOUNDARY[data]))] = 2
    languages = languages.dictionary_encode()
    language_indices = languages.indices.to_numpy().repeat(
        np.diff(starts.searchsorted(text_starts))
    )
    heads = pa.DictionaryArray.from_arrays(language_indices, languages.dictionary)
    return _build_occurrences(position_deltas[:-1].cumsum(), heads, words)


def extend_occurrences(
    position: np.ndarray, phrase: np.ndarray, frequent: np.ndarray, ids: pa.Array
) -> PhraseOccurrences:
    """Return occurrences of phrases one word longer, given the ``frequent`` groups and their ids.

    The relation is semi-joined with the frequent groups and then merge-joined with itself on
    adjacent positions. Each new key is thus the ids of the phrase's prefix (without the last word)
    and suffix (without the first word).
    """
    frequent_lookup = np.full(phrase.max(initial=0) + 1, -1, np.int32)
    frequent_lookup[frequent] = np.arange(len(frequent))
    phrase = frequent_lookup[phrase]
    position, phrase = position.compress(phrase >= 0), phrase.compress(phrase >= 0)
    match_indices = np.flatnonzero(position[1:] == position[:-1] + 1)
    head, tail = (
        pa.DictionaryArray.from_arrays(phrase[match_indices + shift], ids)
        for shift in (0, 1)
    )
    return _build_occurrences(position[match_indices], head, tail)
