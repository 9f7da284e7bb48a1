"""Exact Shapley values for tree models, using the model's imputation values as the baseline.

A feature coalition's value is the model output for a hybrid input that takes those features from
the row and the rest from the baseline. A hybrid reaches a leaf if certain features come from the
row and certain others from the baseline, regardless of the rest. That game has a closed form
(Lundberg et al., 2020), so it is enough to traverse the paths where the row and baseline diverge,
instead of enumerating all coalitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from math import comb

import numpy as np

from starsieve.ml.model import LEAF, Model, Trees, gather, tree_groups

# Feature sets are stored as 64-bit masks.
MAX_FEATURES = 64

# If a leaf requires ``a`` features from one input (row or baseline) and ``b`` from the other, each
# of the ``a`` features is attributed this fraction of its value.
_SHAPLEY_WEIGHTS = np.array(
    [
        [1 / (a * comb(a + b, a)) if a else 0.0 for b in range(MAX_FEATURES + 1)]
        for a in range(MAX_FEATURES + 1)
    ]
)


def _reachable_leaves(
    trees: Trees, group: slice, values: np.ndarray, baseline: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(row, leaf, row_mask, baseline_mask)`` arrays for leaves that a hybrid can reach."""
    roots = trees.roots[group].astype(np.intp)
    row = np.tile(np.arange(len(values)), len(roots))
    node = roots.repeat(len(values))
    row_mask = baseline_mask = np.zeros(len(row), np.uint64)
    while len(row):
        at_leaf, paths = gather(trees.feature, node) == LEAF, (
            row,
            node,
            row_mask,
            baseline_mask,
        )
        yield tuple(array.compress(at_leaf) for array in paths)
        row, node, row_mask, baseline_mask = (
            array.compress(~at_leaf) for array in paths
        )
        feature = gather(trees.feature, node)
        threshold = gather(trees.threshold, node)
        bit = np.uint64(1) << feature.astype(np.uint64)
        row_branch = gather(values, row * values.shape[1] + feature) > threshold
        baseline_branch = gather(baseline, feature) > threshold
        diverges = (row_branch != baseline_branch) & (
            (row_mask | baseline_mask) & bit == 0
        )
        branch = np.where(baseline_mask & bit != 0, baseline_branch, row_branch)
        main_paths = row, 2 * node + branch, row_mask | bit * diverges, baseline_mask
        baseline_paths = row, 2 * node + baseline_branch, row_mask, baseline_mask | bit
        row, edge, row_mask, baseline_mask = (
            np.concatenate([a, b.compress(diverges)])
            for a, b in zip(main_paths, baseline_paths)
        )
        node = gather(trees.children, edge).astype(np.intp)


def _add_contributions(
    sums: np.ndarray, row: np.ndarray, masks: np.ndarray, contribution: np.ndarray
) -> None:
    """Add each contribution to ``sums``, in place, for every feature in its bitmask."""
    while len(active := np.flatnonzero(masks != 0)):
        row, masks, contribution = (
            gather(array, active) for array in (row, masks, contribution)
        )
        lowest_bit = np.bitwise_count(masks ^ (masks - 1)) - 1
        np.add.at(sums.ravel(), row * sums.shape[1] + lowest_bit, contribution)
        masks = masks & (masks - 1)


def shapley_values(
    trees: Trees, values: np.ndarray, baseline: np.ndarray
) -> np.ndarray:
    """Compute each feature's contribution to the summed leaf values, for each imputed row."""
    baseline_outputs = np.ravel(list(trees.leaf_values(baseline[None])))
    # Subtract the baseline's leaf value so that leaves with the same value contribute exactly zero.
    delta = trees.value - baseline_outputs.repeat(
        np.diff(trees.roots, append=len(trees.value))
    )
    sums = np.zeros(values.shape)
    for group in tree_groups(len(trees), len(values)):
        for row, leaf, row_mask, baseline_mask in _reachable_leaves(
            trees, group, values, baseline
        ):
            n_from_row = np.bitwise_count(row_mask)
            n_from_baseline = np.bitwise_count(baseline_mask)
            _add_contributions(
                sums,
                row,
                row_mask,
                delta[leaf] * _SHAPLEY_WEIGHTS[n_from_row, n_from_baseline],
            )
            _add_contributions(
                sums,
                row,
                baseline_mask,
                -delta[leaf] * _SHAPLEY_WEIGHTS[n_from_baseline, n_from_row],
            )
    return sums


def explained_outputs(
    names: Sequence[str],
    models: Sequence[Model],
    columns: Mapping[str, np.ndarray],
    n_rows: int,
) -> np.ndarray:
    """Return one model's baseline output, row output and Shapley values for ``names``, per row.

    The output is a probability for a forest and log-odds for boosted trees. All results are NaN for
    a row with an infinite value in any feature that the model uses.
    """
    [model] = models
    if model.combine not in ("mean", "logistic") or len(model.fills) > MAX_FEATURES:
        raise ValueError(
            f"only two-class trees over at most {MAX_FEATURES} features are explained"
        )
    values = model.matrix(columns, n_rows)
    baseline = model.matrix({}, 1)
    offset, divisor = (
        (0.0, len(model.trees)) if model.combine == "mean" else (model.intercept, 1)
    )
    contributions = dict(
        zip(model.fills, shapley_values(model.trees, values, baseline[0]).T / divisor)
    )
    outputs = (
        offset + sum(model.trees.leaf_values(rows)) / divisor
        for rows in (baseline, values)
    )
    result_columns = [*outputs, *(contributions.get(name, 0.0) for name in names)]
    result = np.column_stack(
        [np.broadcast_to(column, n_rows) for column in result_columns]
    )
    result[np.isinf(values).any(axis=1)] = np.nan
    return result
