"""Stacking: a logistic meta-model over the out-of-fold probabilities of several tree ensembles."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, expr, when

from starsieve.functions.text import nested_literal
from starsieve.ml.adaboost import AdaBoost
from starsieve.ml.binning import NO_FOLD, Split
from starsieve.ml.ensemble import Ensemble, FittedEnsembles, Learner
from starsieve.ml.forests import ExtraTrees, RandomForest
from starsieve.ml.gradient_boosting import BoostedTrees
from starsieve.ml.logistic import LogisticFit, fit_logistic
from starsieve.ml.model import BaseEstimator, Model
from starsieve.ml.predict import with_routed_probabilities
from starsieve.operators.curves import IS_SCORED
from starsieve.operators.folds import with_shuffled_rank
from starsieve.workspace import collect_bounded, materialize, release

INNER_FOLDS = 5


def with_inner_folds(df: DataFrame, folds: Sequence[int]) -> DataFrame:
    """Add a column per outer fold that assigns its training rows to stratified inner folds.

    Rows are randomly ordered once within each label and fold, then assigned round-robin,
    continuing from one fold to the next, so inner fold sizes differ by at most one row per label.
    """
    group_counts = collect_bounded(df.groupBy("label", "fold").count()).to_pylist()

    def inner_fold_expr(held_out: int) -> Column:
        offsets = {
            f"{group['label']} {group['fold']}": sum(
                other["count"]
                for other in group_counts
                if other["label"] == group["label"]
                and held_out != other["fold"] < group["fold"]
            )
            for group in group_counts
        }
        offset = nested_literal(offsets, "map<string, long>")[
            concat_ws(" ", "label", "fold")
        ]
        return ((offset + col("rank")) % INNER_FOLDS).cast("int")

    ranked_df = with_shuffled_rank(df, ["label", "fold"], ["key"])
    columns = {Split(fold).inner_fold_column: inner_fold_expr(fold) for fold in folds}
    return ranked_df.withColumns(columns).drop("rank")


@dataclass(frozen=True)
class Stacking(Learner):
    """Trains a meta-model on five-fold out-of-fold scores and pairs it with refitted base models.

    Its hyperparameters are those of its members, with prefixed names like ``forest.max_depth``.
    """

    members: tuple[tuple[str, Ensemble], ...] = (
        ("boosted", BoostedTrees(n_rounds=500, balance_classes=False)),
        ("forest", RandomForest()),
        ("adaboost", AdaBoost()),
        ("extra", ExtraTrees()),
    )

    def settings(self) -> dict[str, Any]:
        return {
            f"{member}.{name}": value
            for member, ensemble in self.members
            for name, value in ensemble.settings().items()
        }

    def _with(self, settings: Mapping[str, Any]) -> Stacking:
        return Stacking(
            tuple(
                (
                    member,
                    ensemble.tuned(
                        {
                            name: settings[f"{member}.{name}"]
                            for name in ensemble.settings()
                        }
                    ),
                )
                for member, ensemble in self.members
            )
        )

    def needs(self, folds: Sequence[int]) -> dict[Ensemble, list[Split]]:
        splits = [
            Split(fold, inner)
            for fold in folds
            for inner in (NO_FOLD, *range(INNER_FOLDS))
        ]
        return {ensemble: splits for _, ensemble in self.members}

    def assemble(
        self, df: DataFrame, folds: Sequence[int], fitted: FittedEnsembles
    ) -> dict[int, Model]:
        """Build a stack per fold, fitting its meta-model on the base models' out-of-fold scores."""

        def build_meta_features(group: int, fold: int) -> DataFrame:
            routes = {
                inner: [
                    fitted[ensemble][Split(fold, inner)] for _, ensemble in self.members
                ]
                for inner in range(INNER_FOLDS)
            }
            outer_split = Split(fold)
            train_df = df.filter(outer_split.condition)
            scored_df = with_routed_probabilities(
                train_df, outer_split.inner_fold_column, routes
            )
            return scored_df.selectExpr(f"{group} AS group", "label", "probabilities")

        # Use one union branch per stack so that each task loads only that stack's base models.
        meta_df = materialize(
            reduce(DataFrame.union, starmap(build_meta_features, enumerate(folds)))
        )
        input_exprs = [f"probabilities[{index}]" for index in range(len(self.members))]
        meta_fits = fit_logistic(meta_df, input_exprs, len(folds))
        release(meta_df)
        return {
            fold: self._stack(
                meta_fit,
                [fitted[ensemble][Split(fold)] for _, ensemble in self.members],
            )
            for fold, meta_fit in zip(folds, meta_fits, strict=True)
        }

    def _stack(self, meta_fit: LogisticFit, models: Sequence[Model]) -> Model:
        intercept, *weights = meta_fit.weights.tolist()
        if not meta_fit.has_both_labels:
            intercept = math.log(
                (meta_fit.positives + 0.5)
                / (meta_fit.n_examples - meta_fit.positives + 0.5)
            )
        names = [name for name, _ in self.members]
        return Model(
            combine="stack",
            fills=models[0].fills,
            importances={},
            n_rows=models[0].n_rows,
            intercept=intercept,
            bases=[
                BaseEstimator(*member)
                for member in zip(names, models, weights, strict=True)
            ],
        )


def fit_meta_model(predictions_df: DataFrame, members: Sequence[str]) -> LogisticFit:
    """Fit a stacking meta-model on the stored out-of-fold predictions of its members.

    Each training example is a (study, object) pair that every member scored. Duplicate scores
    are averaged.
    """
    score_columns = [f"score_{index}" for index in range(len(members))]
    meta_df = (
        predictions_df.filter(expr(IS_SCORED) & col("model_name").isin(list(members)))
        .groupBy("study_id", "object_no")
        .agg(
            F.max("label").alias("label"),
            *(
                avg(when(col("model_name") == member, col("score"))).alias(name)
                for member, name in zip(members, score_columns, strict=True)
            ),
        )
        .dropna(subset=score_columns)
        .selectExpr("0 AS group", "label", *score_columns)
    )
    materialized_df = materialize(meta_df)
    fit = fit_logistic(materialized_df, score_columns)[0]
    release(materialized_df)
    return fit
