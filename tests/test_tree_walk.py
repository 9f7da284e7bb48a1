"""Tests for decision tree traversal."""

from __future__ import annotations

import numpy as np
import pytest

from starsieve.ml.model import LEAF, Trees


def build_staircase_tree(depth):
    """Build a tree that predicts the ceiling of a non-integer input, clipped to ``[0, depth]``."""
    node_ids = np.arange(2 * depth + 1, dtype=np.int32)
    is_internal = (node_ids % 2 == 0) & (node_ids < 2 * depth)
    children = np.where(
        is_internal[:, None], node_ids[:, None] + [1, 2], node_ids[:, None]
    )
    return Trees(
        node_ids[:1],
        np.where(is_internal, 0, LEAF),
        node_ids / 2,
        children,
        node_ids // 2 * 1.0,
    )


@pytest.mark.parametrize("n_rows", [0, 1, 9, 20_000])
def test_traversal_handles_trees_of_different_depths(n_rows):
    depths = [0, 12, 1, 3, 0]
    trees = Trees.concatenate([build_staircase_tree(depth) for depth in depths])
    values = np.arange(n_rows)[:, None] % 15 - 0.5
    expected = [np.minimum(values[:, 0] + 0.5, depth) for depth in depths]
    assert trees.depths.tolist() == depths and trees.depth == 12
    assert np.array_equal(list(trees.leaf_values(values)), expected)
