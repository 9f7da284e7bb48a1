"""Histogram-based split finding for boosted trees on a bounded sample of rows.

Trees for several models are grown together, level by level. Each active node has a flat histogram
with one entry per feature and bin, holding the sums of two statistics over the node's rows in that
bin. Only the smaller sibling's histogram is built from rows; the other is derived by subtracting it
from the parent's. Splitting after an empty bin is equivalent to splitting before it, so only
non-empty bins are evaluated.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starsieve.ml.codes import BinLookup
from starsieve.ml.ensemble import MIN_GAIN, NO_CUT
from starsieve.ml.model import gather

# Each statistic's magnitudes are scaled to this total per tree, so both fit in one 64-bit integer.
_QUANTIZED_TOTAL = 1 << 30

# Nodes are searched in batches of about this many histogram bins to fit in the CPU cache.
_CELLS_AT_ONCE = 1 << 17


class SplitCriterion(ABC):
    """Split quality measure based on two statistics, ``a`` and ``b``, that are additive over rows."""

    @abstractmethod
    def cost(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the node cost. Split gain is the parent's cost minus the cost of both children."""

    @abstractmethod
    def is_large_enough(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether a node meets the minimum size. Must be false for an empty node."""


class SplitLists(NamedTuple):
    """Trees stored as lists of splits, one array row per tree, padded with ``NO_CUT``.

    All rows start in leaf 0. Split ``s`` moves the rows of leaf ``parent`` whose bin in ``column``
    is greater than ``cut`` to the new leaf ``s + 1``.
    """

    parent: np.ndarray
    column: np.ndarray
    cut: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int, max_leaves: int) -> SplitLists:
        shape = n_trees, max_leaves - 1
        leaf_dtype = np.min_scalar_type(max_leaves)
        return cls(
            np.zeros(shape, leaf_dtype),
            np.zeros(shape, np.int16),
            np.full(shape, NO_CUT, np.uint8),
        )


class TrainingSample(NamedTuple):
    """Sampled row indices for one tree and their statistics; ``b`` is non-negative."""

    rows: np.ndarray
    a: np.ndarray
    b: np.ndarray


def _packed(examples: TrainingSample) -> tuple[np.ndarray, list[float]]:
    """Quantize and pack both statistics into one int64 per row; also return their scale factors."""
    scales = [
        np.abs(stat).sum() / _QUANTIZED_TOTAL or 1.0
        for stat in (examples.a, examples.b)
    ]
    a = np.copysign(
        np.ceil(np.abs(examples.a) / scales[0]), examples.a
    )  # Never round down to 0.
    return (a.astype(np.int64) << 32) + np.ceil(examples.b / scales[1]).astype(
        np.int64
    ), scales


def _unpack_sums(sums: np.ndarray, scales: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack and dequantize both statistics, given one row of scale factors for each."""
    a, b = (half.astype(np.int32).astype(scales.dtype) for half in (sums >> 32, sums))
    a *= scales[0]
    b *= scales[1]
    return a, b


def _find_min_cost_cells(
    hists: np.ndarray, whole: np.ndarray, scales: np.ndarray, criterion: SplitCriterion
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's first lowest-cost bin and its feature's cumulative sum at that bin."""
    is_candidate = hists != 0
    is_candidate[:, 0] = True
    candidates = np.flatnonzero(is_candidate)
    bounds = candidates.searchsorted(np.arange(0, hists.size + 1, hists.shape[1]))
    starts = bounds[:-1]
    lengths = bounds[1:] - bounds[:-1]
    left_sums = gather(hists, candidates).cumsum()
    scales = scales.repeat(lengths, axis=1)
    child_stats = _unpack_sums(left_sums, scales), _unpack_sums(
        whole.repeat(lengths) - left_sums, scales
    )
    cost = criterion.cost(*child_stats[0])
    cost += criterion.cost(*child_stats[1])
    is_valid = criterion.is_large_enough(*child_stats[0]) & criterion.is_large_enough(
        *child_stats[1]
    )
    np.copyto(cost, np.inf, where=~is_valid)
    min_indices = np.flatnonzero(
        cost == np.minimum.reduceat(cost, starts).repeat(lengths)
    )
    best = min_indices[min_indices.searchsorted(starts)]
    return candidates[best] % hists.shape[1], left_sums[best]


def _find_best_splits(
    hists: np.ndarray, whole: np.ndarray, scales: np.ndarray, criterion: SplitCriterion
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best bin to split after and its gain. Ties go to the first bin.

    Candidates are compared in single precision; the best split's gain is then computed in double.
    """
    scales_f32 = scales.astype(np.float32)
    batch_size = max(_CELLS_AT_ONCE // hists.shape[1], 1)
    batches = (
        slice(start, start + batch_size) for start in range(0, len(hists), batch_size)
    )
    results = [
        _find_min_cost_cells(
            hists[batch], whole[batch], scales_f32[:, batch], criterion
        )
        for batch in batches
    ]
    best_bin, left_sums = map(np.concatenate, zip(*results, strict=True))
    stats = _unpack_sums(np.stack([whole, left_sums, whole - left_sums]), scales)
    cost = criterion.cost(*stats)
    is_valid = criterion.is_large_enough(*stats)
    gain = cost[0] - cost[1] - cost[2]
    return best_bin, gain * (
        is_valid[1] & is_valid[2] & (gain > MIN_GAIN * np.abs(cost[0]))
    )


def _select_top_nodes(
    tree: np.ndarray, scores: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tree's top nodes by positive score, up to its limit, along with their ranks."""
    order = np.lexsort((-scores, tree))
    sorted_trees = tree[order]
    rank = np.arange(len(order)) - sorted_trees.searchsorted(sorted_trees)
    is_selected = (rank < limits[sorted_trees]) & (scores[order] > 0)
    return order[is_selected], rank[is_selected]


class TreeGrower:
    """Grows one tree per model, evaluating every feature and bin at every node."""

    def __init__(
        self, lookups: Sequence[BinLookup], max_depth: int, max_leaves: int
    ) -> None:
        self._max_depth = max_depth
        self._max_leaves = max_leaves
        n_bins = np.max([lookup.n_bins for lookup in lookups], axis=0)
        self._starts = np.cumsum(n_bins) - n_bins
        self._width = int(n_bins.sum())
        self._column_of = np.arange(len(n_bins)).repeat(n_bins)
        self._tables = [lookup.table() for lookup in lookups]

    def _lines(
        self, hist_bins: np.ndarray, packed: np.ndarray, node: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build histograms and totals for ``n`` nodes from each row's bins, statistics and node."""
        hists = np.zeros((n, self._width), np.int64)
        totals = np.zeros(n, np.int64)
        node_offsets = node * self._width
        for feature_bins in hist_bins.T:
            np.add.at(hists.ravel(), node_offsets + feature_bins, packed)
        np.add.at(totals, node, packed)
        # Subtract the node total from each feature's last bin so the cumulative sum resets there.
        hists[:, self._starts - 1] -= totals[:, None]
        return hists, totals

    def grow(
        self,
        codes: np.ndarray,
        examples: Sequence[TrainingSample],
        criterion: SplitCriterion,
    ) -> SplitLists:
        """Grow one tree per model from its sampled rows of ``codes``.

        If a level would exceed the leaf limit, only the highest-gain splits are applied. The search
        is limited to the largest nodes, up to twice the number of remaining splits.
        """
        n_trees, (n_columns, n_codes) = len(examples), self._tables[0].shape
        lookup_indices = np.ascontiguousarray(codes.T) + np.arange(n_columns) * n_codes
        bins = [
            gather(table, lookup_indices).take(sample.rows, axis=0)
            for table, sample in zip(self._tables, examples)
        ]
        hist_bins = np.concatenate(bins) + self._starts.astype(
            np.min_scalar_type(self._width)
        )
        tree_stats, scales = zip(*map(_packed, examples), strict=True)
        packed = np.concatenate(tree_stats)
        scales = np.transpose(scales)

        trees = SplitLists.unsplit(n_trees, self._max_leaves)
        n_splits = np.zeros(n_trees, np.intp)
        tree = np.arange(n_trees)
        leaf = np.zeros(n_trees, np.intp)
        rows = np.arange(len(hist_bins))
        node = tree.repeat(list(map(len, tree_stats)))
        hists, totals = self._lines(hist_bins, packed, node, n_trees)
        for levels_left in reversed(range(self._max_depth)):
            best_bin, gain = _find_best_splits(
                hists, totals, scales[:, tree], criterion
            )
            parents, rank = _select_top_nodes(
                tree, gain, self._max_leaves - 1 - n_splits
            )
            rows, node = _select_node_rows(parents, len(hists), rows, node)
            tree = tree[parents]
            leaf = leaf[parents]
            best_bin = best_bin[parents]
            column = self._column_of[best_bin]
            split_idx = n_splits[tree] + rank
            n_splits += np.bincount(tree, minlength=n_trees)

            row_bin = gather(hist_bins, rows * n_columns + gather(column, node))
            node = 2 * node + (row_bin > gather(best_bin, node))
            min_bin = np.full(2 * len(parents), self._width, hist_bins.dtype)
            np.minimum.at(min_bin, node, row_bin)
            # Place the threshold midway through the empty bins between the two children.
            cut = (best_bin + min_bin[1::2] - 1) // 2 - self._starts[column]
            for field, values in zip(trees, (leaf, column, cut), strict=True):
                field[tree, split_idx] = values

            tree = tree.repeat(2)
            leaf = np.column_stack([leaf, split_idx + 1]).ravel()
            sizes = np.bincount(node, minlength=len(tree))
            active, _ = _select_top_nodes(
                tree, sizes - 1, 2 * (self._max_leaves - 1 - n_splits)
            )
            if not (levels_left and len(active)):
                break
            sibling_pairs, pair_idx = np.unique(active >> 1, return_inverse=True)
            smaller = 2 * sibling_pairs + (
                sizes[2 * sibling_pairs + 1] < sizes[2 * sibling_pairs]
            )
            smaller_rows, smaller_node = _select_node_rows(
                smaller, len(tree), rows, node
            )
            smaller_stats = self._lines(
                hist_bins.take(smaller_rows, axis=0),
                gather(packed, smaller_rows),
                smaller_node,
                len(smaller),
            )
            is_smaller = active == smaller[pair_idx]
            smaller_first = np.argsort(~is_smaller, kind="stable")
            active = active[smaller_first]
            derived = slice(is_smaller.sum(), None)
            child_stats = [stats[pair_idx[smaller_first]] for stats in smaller_stats]
            for stats, parent_stats in zip(child_stats, (hists, totals), strict=True):
                np.subtract(
                    parent_stats[parents[active[derived] >> 1]],
                    stats[derived],
                    out=stats[derived],
                )
            hists, totals = child_stats
            rows, node = _select_node_rows(active, len(tree), rows, node)
            tree, leaf = tree[active], leaf[active]
        return trees


def _select_node_rows(
    chosen: np.ndarray, n_nodes: int, rows: np.ndarray, node: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows in the chosen nodes and, for each row, its node's index in ``chosen``."""
    node_mapping = np.full(n_nodes, -1)
    node_mapping[chosen] = np.arange(len(chosen))
    node = gather(node_mapping, node)
    selected_indices = np.flatnonzero(node >= 0)
    return gather(rows, selected_indices), gather(node, selected_indices)
