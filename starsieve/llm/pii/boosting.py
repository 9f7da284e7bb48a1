"""Gradient-boosted trees, trained on a bounded in-memory dataset and compiled to SQL."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starsieve.llm.regression import sigmoid

_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.05


@dataclass(frozen=True)
class Leaf:
    value: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.value)

    def sql(self, features: str) -> str:
        return f"{self.value!r}D"


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: int
    low: Leaf | Split
    high: Leaf | Split

    def predict(self, features: np.ndarray) -> np.ndarray:
        is_low = features[:, self.feature] <= self.threshold
        return np.where(is_low, self.low.predict(features), self.high.predict(features))

    def sql(self, features: str) -> str:
        is_low = f"{features}[{self.feature}] <= {self.threshold}"
        return f"IF({is_low}, {self.low.sql(features)}, {self.high.sql(features)})"


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Leaf | Split:
    """Grow a tree by greedily maximising the second-order gain in log-likelihood."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_split = None
    best_gain = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION) + _MIN_GAIN
    for feature, values in enumerate(features.T if max_depth else ()):
        distinct = np.flatnonzero(np.bincount(values))
        if len(distinct) < 2:
            continue
        low_residual, low_hessian = (
            np.bincount(values, weights).cumsum()[distinct[:-1]]
            for weights in (residuals, hessians)
        )
        gains = low_residual**2 / (low_hessian + _L2_REGULARIZATION)
        gains += (residual_sum - low_residual) ** 2 / (
            hessian_sum - low_hessian + _L2_REGULARIZATION
        )
        if gains[index := gains.argmax()] > best_gain:
            best_split = (feature, int(distinct[index] + distinct[index + 1]) // 2)
            best_gain = gains[index]
    if best_split is None:
        return Leaf(
            float(learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION))
        )
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *children)


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Leaf | Split, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        rounds: int = 40,
        max_depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit each tree to the current residuals. Features must be non-negative integers."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(rounds):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(
                    features,
                    labels - probs,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            margins += trees[-1].predict(features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.predict(features) for tree in self.trees)

    def sql(self, features: str) -> str:
        """Return SQL for the margin, given a SQL expression for the feature array."""
        return f"({' + '.join(tree.sql(features) for tree in self.trees)})"
