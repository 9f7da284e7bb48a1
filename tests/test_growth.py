"""Test boosted tree splits against a brute-force search over every feature and bin of each leaf."""

from __future__ import annotations

import numpy as np
import pytest

from starsieve.ml import growth
from starsieve.ml.codes import BinLookup
from starsieve.ml.ensemble import NO_CUT
from starsieve.ml.gradient_boosting import BoostedTrees
from starsieve.ml.growth import TrainingSample, TreeGrower

N_BINS = np.array([255, 1, 40, 2, 255])
[CRITERION] = BoostedTrees().criteria()


def grow_test_trees(bins, samples):
    last_codes = np.where(np.arange(255) < N_BINS[:, None] - 1, np.arange(1, 256), 255)
    lookup = BinLookup(0, last_codes.astype(np.uint16), np.zeros(len(N_BINS), np.uint8))
    return TreeGrower([lookup] * len(samples), 12, 31).grow(
        bins + 1, samples, CRITERION
    )


def cost(sample, *masks):
    return sum(
        CRITERION.cost(sample.a[mask].sum(), sample.b[mask].sum()) for mask in masks
    )


@pytest.mark.parametrize("cells_at_once", [1, growth._CELLS_AT_ONCE])
def test_each_leaf_split_is_optimal_even_with_sparse_histograms(
    monkeypatch, cells_at_once
):
    monkeypatch.setattr(growth, "_CELLS_AT_ONCE", cells_at_once)
    rng = np.random.default_rng(0)
    bins = rng.integers(N_BINS[:, None], size=(len(N_BINS), 900))
    samples = [
        TrainingSample(
            rng.permutation(900)[:n], rng.normal(size=n), rng.uniform(0.1, 1, n)
        )
        for n in (900, 12, 150)
    ]
    trees = grow_test_trees(bins, samples)
    assert (trees.cut[0] != NO_CUT).all()
    for sample, *splits in zip(samples, *trees):
        features, leaf_ids = bins[:, sample.rows], np.zeros(len(sample.rows), int)
        for new_leaf, (parent, feature_index, threshold) in enumerate(zip(*splits), 1):
            if threshold == NO_CUT:
                break
            in_parent = leaf_ids == parent
            right_masks = (
                feature > edge
                for feature in features
                for edge in np.unique(feature[in_parent])[:-1]
            )
            min_cost = min(
                cost(sample, in_parent & mask, in_parent & ~mask)
                for mask in right_masks
            )
            leaf_ids[in_parent & (features[feature_index] > threshold)] = new_leaf
            assert cost(
                sample, leaf_ids == parent, leaf_ids == new_leaf
            ) == pytest.approx(min_cost, rel=1e-4)


def test_empty_or_zero_gradient_trees_stay_unsplit_without_affecting_others():
    rng = np.random.default_rng(1)
    bins = rng.integers(N_BINS[:, None], size=(len(N_BINS), 50))
    rows = np.arange(50)
    sample = TrainingSample(rows, rng.normal(size=50), np.ones(50))
    degenerate_samples = [
        TrainingSample(rows[:n], np.zeros(n), np.zeros(n)) for n in (0, 50)
    ]
    batched = grow_test_trees(bins, [*degenerate_samples, sample])
    standalone = grow_test_trees(bins, [sample])
    assert (batched.cut[:2] == NO_CUT).all()
    assert all(
        np.array_equal(actual[2], expected[0])
        for actual, expected in zip(batched, standalone)
    )
