"""Vectorized byte-pair encoding of many words, in rounds over flat symbol arrays.

In each round every word merges its lowest-ranked pair, with ties going to the leftmost. This is the
merge order of the sentencepiece library, even when pieces share a score or a merge creates a pair
of higher priority than itself, so the resulting ids are identical.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from starsieve.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from starsieve.llm.pieces.vocabulary import NO_RANK, Vocabulary

# Merging takes about one round per symbol, so longer words are encoded in parts and then joined.
MAX_WORD_SYMBOLS = 256


def merge_in_rounds(
    vocabulary: Vocabulary, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to non-empty words until none remain; return the pieces and word lengths."""
    # Store each piece at the index of its first symbol, so finished words can leave the active set.
    pieces = symbols.astype(np.int32)
    final_lengths = lengths.copy()
    symbols, source_indices, active_words = (
        pieces.copy(),
        np.arange(len(pieces)),
        np.arange(len(lengths)),
    )
    rank, merged = vocabulary.merges(symbols, np.roll(symbols, -1))
    rank[np.cumsum(lengths) - 1] = NO_RANK
    while len(active_words):
        bounds = lengths_to_offsets(lengths)
        best_pairs = np.minimum.reduceat(
            rank.astype(np.int64) << 32 | np.arange(len(rank)), bounds[:-1]
        )
        can_merge = best_pairs >> 32 != NO_RANK
        merge_pos, starts, ends = (
            array[can_merge]
            for array in (best_pairs & 0xFFFFFFFF, bounds[:-1], bounds[1:])
        )
        symbols[merge_pos] = pieces[source_indices[merge_pos]] = merged[merge_pos]
        pieces[source_indices[merge_pos + 1]], rank[merge_pos] = -1, NO_RANK
        for left, step in (
            (merge_pos[merge_pos > starts] - 1, 1),
            (merge_pos[merge_pos + 2 < ends], 2),
        ):
            rank[left], merged[left] = vocabulary.merges(
                symbols[left], symbols[left + step]
            )

        keep_mask = can_merge.repeat(lengths)
        keep_mask[merge_pos + 1] = False
        keep_indices = np.flatnonzero(keep_mask)
        symbols, source_indices, rank, merged = (
            array.take(keep_indices)
            for array in (symbols, source_indices, rank, merged)
        )
        active_words = active_words[can_merge]
        lengths = lengths[can_merge] - 1
        final_lengths[active_words] = lengths
    return pieces[pieces >= 0], final_lengths


def _join_encoded_parts(vocabulary: Vocabulary, parts: list[np.ndarray]) -> list[int]:
    """Combine the encodings of a word's consecutive parts into the encoding of the whole word.

    A piece sequence is the encoding of its text if and only if every adjacent pair is the encoding
    of that pair's text. It is therefore enough to re-encode a window around each part boundary,
    widening it until its outermost pieces are unchanged.
    """

    @lru_cache(maxsize=256)
    def reencode(window: tuple[int, ...]) -> list[int]:
        symbols = np.concatenate([vocabulary.symbols_of(piece) for piece in window])
        return merge_in_rounds(vocabulary, symbols, np.array([len(symbols)]))[
            0
        ].tolist()

    pieces = parts[0].tolist()
    for part in map(np.ndarray.tolist, parts[1:]):
        lookbehind = lookahead = 2
        while True:
            window = (*pieces[-lookbehind:], *part[:lookahead])
            if lookbehind < len(pieces) and reencode(window)[0] != window[0]:
                lookbehind *= 2
            elif lookahead < len(part) and reencode(window)[-1] != window[-1]:
                lookahead *= 2
            else:
                break
        pieces[-lookbehind:] = reencode(window) + part[lookahead:]
    return pieces


def merge_words(
    vocabulary: Vocabulary, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``merge_in_rounds``, but in time linear in the word length."""
    n_parts = -(-lengths // MAX_WORD_SYMBOLS)
    word_indices = lengths_to_parent_indices(n_parts)
    part_offsets = lengths_to_offsets(n_parts)
    offset_in_word = (
        np.arange(len(word_indices)) - part_offsets[word_indices]
    ) * MAX_WORD_SYMBOLS
    part_lengths = np.minimum(lengths[word_indices] - offset_in_word, MAX_WORD_SYMBOLS)
    pieces, part_lengths = merge_in_rounds(vocabulary, symbols, part_lengths)
    bounds = lengths_to_offsets(part_lengths)
    lengths = np.diff(bounds[part_offsets])
    segments = []
    prev_end = 0
    for word_index in np.flatnonzero(n_parts > 1):
        start, *split_points, end = bounds[
            part_offsets[word_index] : part_offsets[word_index + 1] + 1
        ]
        word_pieces = _join_encoded_parts(
            vocabulary, np.split(pieces[start:end], np.subtract(split_points, start))
        )
        segments += [pieces[prev_end:start], np.array(word_pieces, np.int32)]
        lengths[word_index], prev_end = len(word_pieces), end
    return np.concatenate([*segments, pieces[prev_end:]]), lengths
