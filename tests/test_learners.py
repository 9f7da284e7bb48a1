"""Tests of learner invariants and of parity with brute-force NumPy reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from starsieve.ml import codes
from starsieve.ml.adaboost import AdaBoost
from starsieve.ml.binning import Split, fit_binnings
from starsieve.ml.gradient_boosting import BoostedTrees, staged_log_loss
from starsieve.ml.model import ScoringBatch
from starsieve.ml.stacking import with_inner_folds
from starsieve.ml.training import fit_models, trace_boosting
from starsieve.operators.folds import assign_shuffled_folds
from starsieve.schema import FEATURES
from starsieve.workspace import create_local_df
from tests.brute_force import preparation
from tests.brute_force.basics import group_rows_by
from tests.helpers import rows_of, table


def create_training_df(spark, rows):
    schema = "row_id bigint, label int, fold int, " + ", ".join(
        f"{f} double" for f in FEATURES
    )
    data = [
        (n, row["label"], row.get("fold", 0), *map(row.get, FEATURES))
        for n, row in enumerate(rows)
    ]
    return create_local_df(spark, data, schema)


def build_imputed_columns(rows):
    medians = preparation.medians(rows)
    imputed_rows = [preparation.impute_row(row, medians) for row in rows]
    columns = {name: np.array([row[name] for row in imputed_rows]) for name in medians}
    return columns, np.array([row["label"] for row in rows])


def iter_node_masks(nodes, columns, n_rows):
    """Yield each node of a heap-indexed tree with the mask of the rows that reach it."""
    masks = {1: np.ones(n_rows, bool)}
    for node in sorted(nodes, key=lambda node: node["node"]):
        mask = masks.pop(node["node"])
        if node["feature"] is not None:
            left = columns[node["feature"]] <= node["threshold"]
            masks |= {2 * node["node"]: mask & left, 2 * node["node"] + 1: mask & ~left}
        yield node, mask
    assert not masks


def find_greedy_leaves(columns, mask, depth, cost):
    """Return the leaf masks of a greedy tree, trying every feature and threshold at each node."""
    best_split, best_cost = None, cost(mask) - 1e-12
    for values in columns.values() if depth else ():
        for threshold in np.unique(values[mask])[:-1]:
            sides = mask & (values <= threshold), mask & (values > threshold)
            if (split_cost := cost(sides[0]) + cost(sides[1])) < best_cost:
                best_split, best_cost = sides, split_cost
    if best_split is None:
        return [mask]
    return [
        leaf
        for side in best_split
        for leaf in find_greedy_leaves(columns, side, depth - 1, cost)
    ]


def assert_same_model(left, right):
    assert left.fills == right.fills and left.intercept == pytest.approx(
        right.intercept, rel=1e-9
    )
    for field in ("feature", "threshold", "children", "value"):
        assert np.array_equal(getattr(left.trees, field), getattr(right.trees, field))
    for left_base, right_base in zip(left.bases, right.bases, strict=True):
        assert left_base.weight == pytest.approx(right_base.weight, rel=1e-9)
        assert_same_model(left_base.model, right_base.model)


def test_adaboost_stops_early_only_on_perfect_fit(spark):
    separable_df = create_training_df(
        spark, [{"label": n % 2, "snr": n % 2} for n in range(20)]
    )
    assert {
        node.round_no for node in trace_boosting(separable_df, AdaBoost(n_rounds=6))
    } == {1}
    constant_df = create_training_df(
        spark, [{"label": int(n % 3 == 0), "snr": 1} for n in range(21)]
    )
    nodes = trace_boosting(constant_df, AdaBoost(n_rounds=6))
    assert [node.positive_share for node in nodes] == pytest.approx([1 / 3] + [0.5] * 5)


def test_gradient_boosting_matches_newton_boosting(spark):
    rng = np.random.default_rng(3)
    columns = {
        name: rng.integers(0, 6, 400).astype(float) for name in ("snr", "mes", "impact")
    }
    labels = (columns["snr"] - columns["mes"] + rng.normal(0, 2, 400) > -1).astype(int)
    rows = [
        {"label": y, **{n: v[i] for n, v in columns.items()}}
        for i, y in enumerate(labels)
    ]
    learner = BoostedTrees(n_rounds=5, learning_rate=0.3, max_depth=2)
    model = fit_models(create_training_df(spark, rows), {"model": learner})["model"]

    weights = np.where(labels, (1 - labels).sum() / labels.sum(), 1.0)
    margin, losses = np.zeros(400), []
    for _ in range(5):
        p = 1 / (1 + np.exp(-margin))
        g, h = weights * (labels - p), weights * p * (1 - p)
        for leaf in find_greedy_leaves(
            columns, labels >= 0, 2, lambda m: -g[m].sum() ** 2 / (h[m].sum() + 1)
        ):
            margin[leaf] += 0.3 * g[leaf].sum() / (h[leaf].sum() + 1)
        losses.append(np.logaddexp(0, np.where(labels, -margin, margin)).mean())
    scores = ScoringBatch(columns, 400).probabilities(model)[:, 0]
    assert scores == pytest.approx(1 / (1 + np.exp(-margin)), abs=1e-6)

    loss_df = staged_log_loss(
        create_training_df(spark, rows).selectExpr("*", "true AS own"), model, "own"
    )
    assert [
        row.loss for row in loss_df.filter("own").sort("round_no").collect()
    ] == pytest.approx(losses)


def find_best_gain(columns, edges, mask, a, b, cost, is_allowed):
    """Return the highest split gain for the masked rows across all features and bin edges."""
    left = np.vstack(
        [col[mask] <= cuts[:, None] for col, cuts in zip(columns.values(), edges)]
    )
    sides = [(side @ a[mask], side @ b[mask]) for side in (left, ~left)]
    gains = cost(a[mask].sum(), b[mask].sum()) - cost(*sides[0]) - cost(*sides[1])
    return gains.max(initial=0, where=is_allowed(*sides[0]) & is_allowed(*sides[1]))


def test_adaboost_splits_maximize_weighted_gain_in_each_round(spark, tiny_dir):
    rows = preparation.labelled(tiny_dir)
    (columns, labels), df = build_imputed_columns(rows), create_training_df(spark, rows)
    edges = fit_binnings(df, FEATURES, [Split()], 255)[Split()].edges
    trace = [node._asdict() for node in trace_boosting(df, AdaBoost(n_rounds=10))]
    weights = np.full(len(labels), 1 / len(labels))

    def gini(a, b):
        return 2 * a * b / (a + b + 1e-300)

    def is_allowed(a, b):
        return (
            np.where(a * b > 0, np.minimum(a, b), (a + b) / 1000)
            > AdaBoost.min_class_weight
        )

    for _, nodes in group_rows_by(trace, "round_no"):
        a, b = weights * (1 - labels), weights * labels
        for node, mask in iter_node_masks(nodes, columns, len(labels)):
            if node["feature"] is None:
                prob = np.where(
                    labels, node["positive_share"], 1 - node["positive_share"]
                )[mask]
                prob = prob.clip(2.0**-52, 1 - 2.0**-52)
                weights[mask] *= np.sqrt((1 - prob) / prob)
                continue
            left = columns[node["feature"]] <= node["threshold"]
            costs = [
                gini(a[m].sum(), b[m].sum()) for m in (mask, mask & left, mask & ~left)
            ]
            best_gain = find_best_gain(columns, edges, mask, a, b, gini, is_allowed)
            assert costs[0] - costs[1] - costs[2] == pytest.approx(
                best_gain, rel=1e-6, abs=1e-12
            )
        weights /= weights.sum()


def test_inner_folds_of_every_stack_are_stratified(spark):
    columns = ("id AS key", "int(id % 7 < 2) AS label", "id % 11 % 3 AS fold")
    df = spark.range(503).selectExpr(*columns)
    rows = rows_of(with_inner_folds(df, [-1, 0, 1, 2]))
    for fold in (-1, 0, 1, 2):
        for _, class_rows in group_rows_by(
            [row for row in rows if row["fold"] != fold], "label"
        ):
            sizes = Counter(row[Split(fold).inner_fold_column] for row in class_rows)
            assert (
                set(sizes) == set(range(5))
                and max(sizes.values()) - min(sizes.values()) <= 1
            )


def test_equal_frequency_bins_are_fitted_on_training_rows_only(spark):
    rows = [
        {"label": n % 2, "fold": int(n >= 1000), "snr": n**2, "mes": min(n, 1)}
        for n in range(1500)
    ]
    df = create_training_df(spark, rows)
    binning = fit_binnings(df, FEATURES, [Split(1)], 12)[Split(1)]
    assert (binning.negatives, binning.positives) == (500, 500)
    assert binning.medians == {"mes": 1.0, "snr": (499**2 + 500**2) / 2}
    mes, snr = ([row[name] for row in rows[:1000]] for name in binning.medians)
    assert np.bincount(binning.edges[0].searchsorted(mes)).tolist() == [1, 999]
    assert set(np.bincount(binning.edges[1].searchsorted(snr))) <= {0, 100}
