"""Base classes and utilities shared by all learners."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from starsieve.ml.binning import MAX_BINS, Split
from starsieve.ml.codes import ModelView
from starsieve.ml.journal import JournalEntry
from starsieve.ml.model import LEAF, Model, Trees
from starsieve.ml.passes import FitCoroutine, PassRunner
from starsieve.schema import DEFAULT_SEED

# Sentinel for "no split": no bin index exceeds it.
NO_CUT = MAX_BINS

# A split's gain must exceed this fraction of the node's cost, so rounding error cannot cause one.
MIN_GAIN = 1e-9


class Learner(ABC):
    """Base class for learners that build models from fitted tree ensembles."""

    @abstractmethod
    def needs(self, folds: Sequence[int]) -> dict[Ensemble, list[Split]]:
        """Return the ensembles to fit, and their training splits, for the given held-out folds."""

    @abstractmethod
    def assemble(
        self, df: DataFrame, folds: Sequence[int], fitted: FittedEnsembles
    ) -> dict[int, Model]:
        """Build each fold's model from the fitted ensembles."""

    @abstractmethod
    def settings(self) -> dict[str, Any]:
        """Return all hyperparameters by name, as plain values."""

    @abstractmethod
    def _with(self, settings: Mapping[str, Any]) -> Learner:
        """Create a learner of the same type from a complete set of hyperparameters."""

    def tuned(self, overrides: Mapping[str, Any]) -> Learner:
        """Return a copy of this learner with the given hyperparameters overridden."""
        current = self.settings()
        if unknown := sorted(overrides.keys() - current.keys()):
            raise ValueError(
                f"there is no setting {unknown[0]!r}; there are {', '.join(current)}"
            )
        return self._with(current | dict(overrides))


@dataclass(frozen=True, kw_only=True)
class Ensemble(Learner):
    """Hyperparameters of a tree learner. Identical configurations are fitted once and shared."""

    seed: int = DEFAULT_SEED

    @abstractmethod
    def fit(
        self,
        runner: PassRunner,
        views: Mapping[Split, ModelView],
        log: list[JournalEntry],
    ) -> FitCoroutine[dict[Split, Model]]:
        """Fit one model per view, sharing the same passes over the data.

        Completed trees are appended to ``log``. Trees already recorded there are not refitted.
        """

    def needs(self, folds: Sequence[int]) -> dict[Ensemble, list[Split]]:
        return {self: [Split(fold) for fold in folds]}

    def assemble(
        self, df: DataFrame, folds: Sequence[int], fitted: FittedEnsembles
    ) -> dict[int, Model]:
        return {fold: fitted[self][Split(fold)] for fold in folds}

    def settings(self) -> dict[str, Any]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def _with(self, settings: Mapping[str, Any]) -> Ensemble:
        return replace(self, **settings)

    def _require(self, minimum: int, *names: str) -> None:
        for name in names:
            if getattr(self, name) < minimum:
                raise ValueError(
                    f"{name} must be at least {minimum}, not {getattr(self, name)}"
                )


FittedEnsembles = Mapping[Ensemble, Mapping[Split, Model]]


class BinnedTrees(NamedTuple):
    """Trees that split on bin indices, stored consecutively in flat node arrays.

    Bins up to and including a node's ``cut`` go to its left child ``low``, and the rest go to
    ``low + 1``. A leaf has ``NO_CUT`` and points to itself.
    """

    roots: np.ndarray
    column: np.ndarray
    cut: np.ndarray
    low: np.ndarray

    @property
    def is_inner(self) -> np.ndarray:
        return self.cut != NO_CUT

    def gains(self, cost: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the total split gain per column, given the cost of every node."""
        internal = np.flatnonzero(self.is_inner)
        gain = cost[internal] - cost[self.low[internal]] - cost[self.low[internal] + 1]
        return np.bincount(self.column[internal], gain.clip(0), n_columns)

    def with_thresholds(self, view: ModelView, leaf_values: np.ndarray) -> Trees:
        """Convert to ``Trees`` with the model's feature indices, thresholds and ``leaf_values``."""
        is_internal = self.is_inner
        threshold = np.zeros(len(is_internal))
        threshold[is_internal] = view.edges[
            self.column[is_internal], self.cut[is_internal]
        ]
        return Trees(
            roots=self.roots.astype(np.int32),
            feature=np.where(
                is_internal, view.columns.searchsorted(self.column), LEAF
            ).astype(np.int32),
            threshold=threshold,
            children=np.column_stack([self.low, self.low + is_internal]).astype(
                np.int32
            ),
            value=np.where(is_internal, 0.0, leaf_values),
        )


def build_model(
    view: ModelView,
    combine: str,
    trees: Trees,
    gains: np.ndarray,
    intercept: float = 0.0,
) -> Model:
    """Build a model whose feature importances are the normalised split gains."""
    if not gains.any():
        gains = np.bincount(view.splittable, minlength=len(gains))
    importances = gains[view.columns] / (gains.sum() or 1.0)
    return Model(
        combine=combine,
        fills=view.binning.medians,
        importances=dict(zip(view.binning.medians, importances.tolist(), strict=True)),
        n_rows=view.binning.n_rows,
        trees=trees,
        intercept=intercept,
    )


def gini_cost(negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Return a node's Gini impurity times its weight, or 0 for an empty node."""
    return (
        2
        * negative
        * positive
        / (negative + positive + float(np.finfo(np.float32).tiny))
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each 64-bit integer with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_to_uniform(keys: np.ndarray) -> np.ndarray:
    """Map each 64-bit key to a deterministic pseudorandom value in [0, 1)."""
    return (splitmix64(keys) >> 11) * 2.0**-53
