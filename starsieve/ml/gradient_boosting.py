"""Gradient-boosted trees for the logistic loss."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsieve.functions.text import quoted
from starsieve.ml.boosting import Booster, Loss, BoostingHistory
from starsieve.ml.codes import ModelView
from starsieve.ml.ensemble import build_model
from starsieve.ml.growth import SplitCriterion
from starsieve.ml.model import Model, sigmoid
from starsieve.operators.folds import POSITIVE_WEIGHT_EPSILON
from starsieve.workspace import ship_package

# Residuals and Hessians are summed in fixed point, as integer multiples of this scale.
_FIXED_POINT_SCALE = 2.0**-20


@dataclass(frozen=True)
class _NewtonCost(SplitCriterion):
    """Second-order loss approximation, where ``a`` sums residuals and ``b`` sums Hessians."""

    l2: float
    min_leaf_curvature: float

    def cost(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a * a / (-self.l2 - b)

    def is_large_enough(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return b > self.min_leaf_curvature


@dataclass(frozen=True, kw_only=True)
class _LogLoss(Loss):
    start: float
    positive_weight: float
    learning_rate: float
    l2: float

    def amounts(
        self, label: np.ndarray, margin: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(margin)
        weight = label * (self.positive_weight - 1) + 1
        return weight * (label - p), weight * p * (1 - p)

    def terms(self, label: np.ndarray, margin: np.ndarray) -> Iterable[np.ndarray]:
        return (
            np.rint(stat * (1 / _FIXED_POINT_SCALE))
            for stat in self.amounts(label, margin)
        )

    def settle(self, sums: np.ndarray) -> tuple[np.ndarray, Loss]:
        residual, hessian = sums.sum(axis=1) * _FIXED_POINT_SCALE
        return self.learning_rate * residual / (hessian + self.l2), self


@dataclass(frozen=True, kw_only=True)
class BoostedTrees(Booster):
    """Newton boosting: each round fits one tree, over all features, to the current residuals."""

    n_rounds: int = 800
    learning_rate: float = 0.05
    max_leaves: int = 31
    max_depth: int = 12
    balance_classes: bool = True
    l2: float = 1.0
    min_leaf_curvature: float = 0.001

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require(2, "max_leaves")
        self._require(0, "learning_rate", "l2", "min_leaf_curvature")

    @property
    def leaf_limit(self) -> int:
        return min(self.max_leaves, 1 << self.max_depth)

    @property
    def _ridge(self) -> float:
        """L2 penalty, kept positive to avoid division by zero for a leaf with a zero Hessian."""
        return max(self.l2, _FIXED_POINT_SCALE)

    def criteria(self) -> Sequence[SplitCriterion]:
        return [_NewtonCost(self._ridge, self.min_leaf_curvature)]

    def first_loss(self, view: ModelView) -> Loss:
        negatives = view.binning.negatives
        positives = view.binning.positives
        weight = 1.0
        if self.balance_classes and negatives:
            weight = negatives / (positives + POSITIVE_WEIGHT_EPSILON)
        return _LogLoss(
            start=math.log((weight * positives + 0.5) / (negatives + 0.5)),
            positive_weight=weight,
            learning_rate=self.learning_rate,
            l2=self._ridge,
        )

    def finish(self, view: ModelView, history: BoostingHistory) -> Model:
        loss, (trees, sums) = self.first_loss(view), history
        leaf_values, _ = loss.settle(sums)
        gains = trees.gains(
            self.criteria()[0].cost(*sums.sum(axis=1) * _FIXED_POINT_SCALE),
            len(view.edges),
        )
        return build_model(
            view,
            "logistic",
            trees.with_thresholds(view, leaf_values),
            gains,
            loss.start,
        )


def staged_log_loss(df: DataFrame, model: Model, group_col: str) -> DataFrame:
    """Return ``n_rows`` and mean ``loss`` after each boosting round, grouped by a boolean column."""
    ship_package(df.sparkSession)
    model_broadcast = df.sparkSession.sparkContext.broadcast(model)

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boosted_model = model_broadcast.value
        losses = np.zeros((2, len(boosted_model.trees)))
        counts = np.zeros(2, int)
        for batch in batches:
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.schema.names
            }
            group_ids = columns[group_col].astype(int)
            sign = 1.0 - 2.0 * columns["label"]
            margin = np.full(len(batch), boosted_model.intercept)
            features = boosted_model.matrix(columns, len(batch))
            for round_idx, leaf_values in enumerate(
                boosted_model.trees.leaf_values(features)
            ):
                margin += leaf_values
                losses[:, round_idx] += np.bincount(
                    group_ids, np.logaddexp(0.0, sign * margin), 2
                )
            counts += np.bincount(group_ids, minlength=2)
        yield pa.record_batch(
            {group_col: [False, True], "n": counts, "losses": losses.tolist()}
        )

    return (
        df.select(group_col, "label", *map(quoted, model.fills))
        .mapInArrow(sum_losses, f"{group_col} boolean, n bigint, losses array<double>")
        .selectExpr(group_col, "n", "posexplode(losses) AS (earlier, loss)")
        .groupBy(group_col, expr("earlier + 1 AS round_no"))
        .agg(expr("sum(n) AS n_rows"), expr("try_divide(sum(loss), sum(n)) AS loss"))
    )
