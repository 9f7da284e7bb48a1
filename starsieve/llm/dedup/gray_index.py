"""Hierarchical index of 64-bit fingerprints for all-pairs Hamming distance search.

Fingerprints are sorted in Gray code order. Neighbors in this order differ in few of their leading
bits, so a contiguous range shares a long masked bit pattern, which is stored in its parent node.
If the patterns of two nodes already differ in too many bits, no pair across their subtrees can
match, and the node pair is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PAIR_BATCH_SIZE = 1 << 15


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned fingerprint in the reflected Gray code sequence."""
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


class GrayIndex:
    """Binary tree with fingerprints at level 0, where node i has children 2i and 2i + 1."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        fingerprints = fingerprints.view(np.uint64)
        self._order = np.argsort(gray_rank(fingerprints), kind="stable")
        patterns = fingerprints[self._order]
        masks = ~np.zeros_like(fingerprints)
        self._levels = [(patterns, masks)]
        while len(patterns) > 1:
            left = np.arange(0, len(patterns), 2)
            right = np.minimum(left + 1, len(patterns) - 1)
            masks = masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
            patterns = patterns[left] & masks
            self._levels.append((patterns, masks))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each pair within ``max_distance`` bits once, in bounded batches."""
        root = np.zeros(min(len(self._order), 1), np.int64)
        stack = [(len(self._levels) - 1, root, root, root)]
        while stack:
            level, left, right, distances = stack.pop()
            if level == 0:
                yield self._order[left[left < right]], self._order[right[left < right]]
                continue
            left, right, distances = self._descend(level, left, right, distances)
            candidates = np.flatnonzero(distances <= max_distance)
            for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
                batch = candidates[start : start + _PAIR_BATCH_SIZE]
                stack.append((level - 1, left[batch], right[batch], distances[batch]))

    def _descend(
        self, level: int, left: np.ndarray, right: np.ndarray, distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand node pairs into child pairs, adding the Hamming distance of newly fixed bits."""
        _, parent_masks = self._levels[level]
        patterns, masks = self._levels[level - 1]
        counted_bits = parent_masks[left] & parent_masks[right]
        left = (2 * left[:, None] + (0, 0, 1, 1)).ravel()
        right = (2 * right[:, None] + (0, 1, 0, 1)).ravel()
        valid_idx = np.flatnonzero((left <= right) & (right < len(patterns)))
        left = left[valid_idx]
        right = right[valid_idx]
        parent_idx = valid_idx >> 2
        new_bits = masks[left] & masks[right] & ~counted_bits[parent_idx]
        increments = np.bitwise_count((patterns[left] ^ patterns[right]) & new_bits)
        return left, right, distances[parent_idx] + increments
