"""Tests of shared training passes: feature encoding, row sampling, and checkpoint recovery."""

from __future__ import annotations

import json
import pickle
from dataclasses import replace

import numpy as np
import pytest

from starsieve.ml import boosting, passes
from starsieve.ml.binning import Split, fit_binnings
from starsieve.ml.codes import FeatureEncoding
from starsieve.ml.gradient_boosting import BoostedTrees
from starsieve.ml.journal import FitPaused, TrainingJournal, StaleCheckpointError
from starsieve.ml.model import LEAF
from starsieve.ml.training import extend_booster, fit_models
from starsieve.plans.preparation import labelled_rows
from starsieve.sources.model_table import read_models
from starsieve.workspace import ship_package
from tests.brute_force import preparation
from tests.test_learners import (
    assert_same_model,
    build_imputed_columns,
    create_training_df,
)


@pytest.fixture
def requests_made(monkeypatch):
    """Record the requests passed to each ``PassRunner.answer`` call."""
    calls, original = [], passes.PassRunner.answer
    monkeypatch.setattr(
        passes.PassRunner,
        "answer",
        lambda self, reqs: calls.append(reqs) or original(self, reqs),
    )
    return calls


def iter_node_masks(trees, root, columns):
    """Return each node of a tree with the mask of the rows that reach it."""
    values = list(columns.values())
    node_masks = [(root, np.ones(len(values[0]), bool))]
    for node, mask in node_masks:
        if trees.feature[node] != LEAF:
            left = values[trees.feature[node]] <= trees.threshold[node]
            node_masks += zip(trees.children[node], (mask & left, mask & ~left))
    return node_masks


def test_shared_encoding_preserves_rows_and_bins_of_each_model(spark):
    df = spark.range(900).selectExpr(
        "id AS key",
        "int(id % 2) AS label",
        "id % 10 AS fold",
        "IF(id % 7 = 0, NULL, sin(id)) AS gappy",
        "IF(id % 10 = 3, double(id), NULL) AS in_one_fold",
    )
    features = ["gappy", "in_one_fold"]
    splits = [Split(fold) for fold in range(10)]
    ship_package(spark)
    encoding = FeatureEncoding(features, fit_binnings(df, features, splits, 255))
    pdf = df.toPandas()
    blocks = encoding.encode(df).collect()
    assert sum(block.codes.size for block in blocks) == 900 * 2
    for split, view in encoding.views.items():
        assert list(view.binning.medians) == features[: 2 - (split.fold == 3)]
        for block in blocks:
            block_pdf = pdf.iloc[block.key.astype(int)]
            assert np.array_equal(
                block.rows_of(view.lookup.model_no),
                np.flatnonzero(block_pdf.fold != split.fold),
            )
            for column, (name, median) in enumerate(view.binning.medians.items()):
                expected = view.binning.edges[column].searchsorted(
                    block_pdf[name].fillna(median)
                )
                assert np.array_equal(view.lookup.bins(block)[column], expected)


def test_splits_use_fresh_bounded_samples_and_leaf_values_use_all_rows(
    spark, sample_dir, monkeypatch
):
    rows = preparation.labelled(sample_dir)
    samples = []
    original = boosting._GroupStats.drawn
    monkeypatch.setattr(
        boosting._GroupStats,
        "drawn",
        lambda self: samples.append(original(self)) or samples[-1],
    )
    learner = BoostedTrees(n_rounds=12, split_rows=300, balance_classes=False)
    model = fit_models(create_training_df(spark, rows), {"model": learner})["model"]
    key_sets = [set(block.key.tolist()) for block, _ in samples]
    assert all(230 < len(keys) < 370 for keys in key_sets) and len(
        set().union(*key_sets)
    ) > 0.7 * len(rows)

    columns, labels = build_imputed_columns(rows)
    margin = np.full(len(labels), model.intercept)
    for root in model.trees.roots:
        p = 1 / (1 + np.exp(-margin))
        for node, mask in iter_node_masks(model.trees, root, columns):
            if model.trees.feature[node] == LEAF:
                step = 0.05 * (labels - p)[mask].sum() / ((p * (1 - p))[mask].sum() + 1)
                assert mask.any() and model.trees.value[node] == pytest.approx(
                    step, abs=1e-6
                )
                margin[mask] += step


def test_extend_booster_resumes_to_same_model_and_rejects_stale_checkpoints(
    spark, tiny_dir, tmp_path
):
    df = labelled_rows(spark, tiny_dir)
    model = read_models(spark, tiny_dir).load("lightgbm")
    learner = BoostedTrees(n_rounds=10, split_rows=150, balance_classes=False)
    journal_dir = str(tmp_path)
    with pytest.raises(FitPaused):
        extend_booster(
            df,
            model,
            learner,
            journal=TrainingJournal(spark, journal_dir, pause_after=4),
        )
    for changed_args in [
        (df.fillna(0.0), model, learner),
        (df, replace(model, intercept=9.0), learner),
        (df, model, replace(learner, learning_rate=0.1)),
    ]:
        with pytest.raises(StaleCheckpointError):
            extend_booster(*changed_args, journal=TrainingJournal(spark, journal_dir))
    resumed = extend_booster(
        df, model, learner, journal=TrainingJournal(spark, journal_dir)
    )
    assert_same_model(resumed, extend_booster(df, model, learner))
    reset_journal = TrainingJournal(spark, journal_dir, start_over=True)
    assert (
        extend_booster(df.where("false"), model, learner, journal=reset_journal)
        is model
    )
