"""Heuristic counts for detecting short, repetitive or symbol-heavy text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsieve.llm.arrays import (
    factorize,
    get_bytes_and_offsets,
    list_lengths,
    lengths_to_parent_indices,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pc.list_flatten(lines_per_text)
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = lengths_to_parent_indices(list_lengths(lines_per_text))[is_non_blank]
    distinct = np.unique(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[is_non_blank]
    )
    return np.bincount(text_indices, minlength=len(texts)) - np.bincount(
        distinct >> 32, minlength=len(texts)
    )


def _flag_repeated_trigrams(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Flag each word that belongs to a trigram occurring more than once in the same text."""
    covered = np.zeros(len(word_ids), bool)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    group_ids = text_indices[starts]
    # Refine the groups one word at a time, dropping trigrams whose prefix is already unique.
    for offset in range(3):
        _, group_ids = factorize(
            group_ids.astype(np.int64) << 32 | word_ids[starts + offset]
        )
        repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[repeated]
        group_ids = group_ids[repeated]
    for offset in range(3):
        covered[starts + offset] = True
    return covered


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` for each text. Words are delimited by ASCII whitespace."""
    encoded, text_indices = split_words(texts)
    word_ids = encoded.indices.to_numpy()
    data, offsets = get_bytes_and_offsets(texts)
    word_chars = pc.utf8_length(encoded.dictionary).to_numpy()[word_ids]
    repeat_text_indices = text_indices[_flag_repeated_trigrams(word_ids, text_indices)]
    return {
        "n_words": np.bincount(text_indices, minlength=len(texts)),
        "word_chars": np.bincount(text_indices, word_chars, len(texts)).astype(
            np.int64
        ),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets)
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": np.bincount(repeat_text_indices, minlength=len(texts)),
    }
