"""Real AdaBoost (Friedman, Hastie and Tibshirani, 2000) over shallow Gini trees."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starsieve.ml.boosting import Booster, Loss, BoostingHistory
from starsieve.ml.codes import ModelView
from starsieve.ml.ensemble import build_model, gini_cost
from starsieve.ml.growth import SplitCriterion
from starsieve.ml.model import LEAF, Model

# Leaf class probabilities are clipped to stay this far from 0 and 1.
PROBABILITY_CLIP = 2.0**-52

# Row weights sum to 1 and are accumulated exactly, as integer multiples of these scales, because
# a leaf's value is sensitive to even a tiny minority-class weight.
_FIXED_POINT_SCALES = 2.0 ** -np.array([52, 76, 100, 124, 148])

# Added to denominators to avoid division by zero.
_TINY = float(np.finfo(float).tiny)

_MAX_DEPTH = 10


class Node(NamedTuple):
    """A node of one round's tree. The root is 1; node ``k`` has children ``2k`` and ``2k + 1``."""

    round_no: int
    node: int
    feature: str | None
    threshold: float | None
    n_rows: int
    positives: int
    weight: float
    positive_share: float


@dataclass(frozen=True)
class _WeightedGini(SplitCriterion):
    """Gini impurity criterion whose split statistics are the weights of labels 0 and 1."""

    min_class_weight: float

    def cost(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return gini_cost(a, b)

    def is_large_enough(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        # A tiny minority-class weight would dominate the leaf value, and a pure leaf is only
        # reliable if its total weight is large.
        minority = np.minimum(a, b)
        min_weight = self.min_class_weight
        return (minority > min_weight) | ((minority == 0) & (a + b > 1000 * min_weight))


def _decode_weights(sums: np.ndarray) -> np.ndarray:
    """Convert the fixed-point sums of ``_ExponentialLoss`` terms to weights by label and node."""
    return (sums[1:] * _FIXED_POINT_SCALES[:, None, None]).sum(axis=0)


def _half_log_odds(weights: np.ndarray) -> np.ndarray:
    """Compute each leaf's margin update from its weights for labels 0 and 1."""
    probs = np.clip(
        weights / (weights.sum(axis=0) + _TINY), PROBABILITY_CLIP, 1 - PROBABILITY_CLIP
    )
    return np.log(probs[1] / probs[0]) / 2


@dataclass(frozen=True, kw_only=True)
class _ExponentialLoss(Loss):
    """Exponential loss, with row weights derived from the margins.

    ``log_scale`` is the log of the total weight before normalisation. The terms are a constant 1,
    to count rows, followed by the weight's component at each fixed-point scale.
    """

    log_scale: float
    is_done: bool = False

    def _row_weights(self, label: np.ndarray, margin: np.ndarray) -> np.ndarray:
        return np.exp((1.0 - 2.0 * label) * margin - self.log_scale)

    def amounts(
        self, label: np.ndarray, margin: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        weight = self._row_weights(label, margin) + _TINY
        weight /= weight.sum()
        return weight * ~label, weight * label

    def terms(self, label: np.ndarray, margin: np.ndarray) -> Iterable[np.ndarray]:
        remainder = self._row_weights(label, margin)
        yield np.ones(len(remainder))
        for scale in _FIXED_POINT_SCALES:
            yield (quotient := np.floor(remainder * (1 / scale)))
            remainder = remainder - quotient * scale

    def settle(self, sums: np.ndarray) -> tuple[np.ndarray, Loss]:
        weights = _decode_weights(sums)
        values = _half_log_odds(weights)
        log_scale = self.log_scale + math.log(
            (weights * np.exp([values, -values])).sum()
        )
        return values, _ExponentialLoss(
            log_scale=log_scale, is_done=not sums[0].min(axis=0).any()
        )


@dataclass(frozen=True, kw_only=True)
class AdaBoost(Booster):
    """AdaBoost classifier that fits one tree per round, using all features and the current weights.

    Each round increases the weight of misclassified rows. Boosting stops early only if a tree has
    zero training error. The model's log-odds are the mean of the trees' log-odds, as in SAMME.R;
    summing them would give the same ranking but push most probabilities close to 0 or 1.

    Every class present in a leaf must have a weight above ``min_class_weight``. This constraint is
    dropped if it would rule out all splits.
    """

    n_rounds: int = 200
    max_depth: int = 3
    min_class_weight: float = 1e-4

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.max_depth > _MAX_DEPTH:
            raise ValueError(
                f"max_depth must be at most {_MAX_DEPTH}, not {self.max_depth}"
            )

    @property
    def leaf_limit(self) -> int:
        return 1 << self.max_depth

    def criteria(self) -> Sequence[SplitCriterion]:
        return [
            _WeightedGini(weight)
            for weight in sorted({self.min_class_weight, 0.0})[::-1]
        ]

    def first_loss(self, view: ModelView) -> Loss:
        return _ExponentialLoss(log_scale=math.log(view.binning.n_rows))

    def finish(self, view: ModelView, history: BoostingHistory) -> Model:
        trees = history.trees
        weights = _decode_weights(history.sums)
        mean_log_odds = 2 * _half_log_odds(weights) / len(trees.roots)
        gains = trees.gains(gini_cost(*weights), len(view.edges))
        return build_model(
            view, "logistic", trees.with_thresholds(view, mean_log_odds), gains
        )


def trace_nodes(view: ModelView, history: BoostingHistory) -> Iterator[Node]:
    """Yield the nodes of each round's tree, with the row weights used to fit it."""
    counts = history.sums[0]
    weights = _decode_weights(history.sums)
    names = list(view.binning.medians)
    trees = history.trees.with_thresholds(view, _half_log_odds(weights))
    for round_no, (root, end) in enumerate(
        pairwise([*trees.roots, len(trees.feature)]), 1
    ):
        node_ids = {root: 1}
        for node in range(root, end):
            node_id = node_ids[node]
            is_leaf = trees.feature[node] == LEAF
            if not is_leaf:
                node_ids |= zip(
                    trees.children[node], (2 * node_id, 2 * node_id + 1), strict=True
                )
            yield Node(
                round_no=round_no,
                node=node_id,
                feature=None if is_leaf else names[trees.feature[node]],
                threshold=None if is_leaf else float(trees.threshold[node]),
                n_rows=int(counts[:, node].sum()),
                positives=int(counts[1, node]),
                weight=float(weights[:, node].sum()),
                positive_share=float(
                    weights[1, node] / (weights[:, node].sum() + _TINY)
                ),
            )


# A single tree on uniformly weighted rows. With only one round, a much larger sample is affordable.
BASE_TREE = AdaBoost(n_rounds=1, min_class_weight=0.0, split_rows=1 << 17)
