"""Fitted classifiers: preprocessing, tree storage, and conversion of leaf values to probabilities."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

LEAF = -1

# Trees are traversed in batches of about this many tree-row pairs to fit in the CPU cache.
_PAIRS_PER_BATCH = 16_384


def tree_groups(n_trees: int, n_rows: int) -> Iterator[slice]:
    step = max(_PAIRS_PER_BATCH // max(n_rows, 1), 1)
    return (
        slice(start, min(start + step, n_trees)) for start in range(0, n_trees, step)
    )


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at known-valid indices. Skipping the bounds check is about twice as fast."""
    return values.take(indices, mode="clip")


def sigmoid(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-margin))


@dataclass(frozen=True, eq=False)
class Trees:
    """The nodes of all of a model's trees, stored in flat arrays. A leaf's feature is ``LEAF``.

    ``children`` holds the left and right child of each node. A leaf points to itself, so all rows
    can take the same number of traversal steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def none(cls) -> Trees:
        indices = np.empty(0, np.int32)
        values = np.empty(0)
        return cls(indices, indices, values, indices.reshape(0, 2), values)

    @classmethod
    def concatenate(cls, parts: Sequence[Trees]) -> Trees:
        parts = [cls.none(), *parts]
        offsets = np.cumsum([0, *(len(part.feature) for part in parts)], dtype=np.int32)
        return cls(
            np.concatenate(
                [part.roots + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.feature for part in parts]),
            np.concatenate([part.threshold for part in parts]),
            np.concatenate(
                [part.children + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.value for part in parts]),
        )

    def __len__(self) -> int:
        return len(self.roots)

    @cached_property
    def depths(self) -> np.ndarray:
        """Maximum root-to-leaf depth of each tree."""
        depths = np.zeros(len(self), np.intp)
        nodes = self.roots
        tree = np.arange(len(self))
        while (is_internal := self.feature[nodes] != LEAF).any():
            nodes = self.children[nodes[is_internal]].ravel()
            tree = tree[is_internal].repeat(2)
            depths[tree] += 1
        return depths

    @property
    def depth(self) -> int:
        return int(self.depths.max(initial=0))

    def leaf_values(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per tree with the leaf value for each row of an imputed feature matrix."""
        flat_matrix = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        feature = self.feature.astype(np.intp)
        children = self.children.ravel().astype(np.intp)
        for tree_batch in tree_groups(len(self), len(matrix)):
            # All rows start at the root, so the first step looks up only one node per tree.
            node = self.roots[tree_batch, None].astype(np.intp)
            for _ in range(self.depths[tree_batch].max()):
                value = flat_matrix.take(
                    row_offsets + feature.take(node, mode="wrap"), mode="wrap"
                )
                child_idx = (value > self.threshold.take(node, mode="wrap")).astype(
                    np.intp
                )
                child_idx += node
                child_idx += node
                node = children.take(child_idx, mode="wrap")
            outputs = gather(self.value, node)
            yield from (
                outputs
                if node.shape[1] == len(matrix)
                else outputs.repeat(len(matrix), 1)
            )


@dataclass(frozen=True, eq=False)
class Model:
    """A tree ensemble or a stack of ensembles.

    ``fills`` maps each input feature to the value imputed when it is missing.
    ``combine`` is ``mean`` for forests, ``logistic`` for boosted trees, ``stack`` for a logistic
    model over ``bases``, or ``softmax`` for trees assigned round-robin to three classes.
    """

    combine: str
    fills: Mapping[str, float]
    importances: Mapping[str, float]
    n_rows: int
    trees: Trees = Trees.none()
    intercept: float = 0.0
    bases: Sequence[BaseEstimator] = ()

    @property
    def n_classes(self) -> int:
        return 3 if self.combine == "softmax" else 2

    @property
    def n_trees(self) -> int:
        return len(self.trees) + sum(base.model.n_trees for base in self.bases)

    @property
    def nbytes(self) -> int:
        arrays = (
            self.trees.feature,
            self.trees.threshold,
            self.trees.children,
            self.trees.value,
        )
        return sum(
            part.nbytes for part in (*arrays, *(base.model for base in self.bases))
        )

    def renamed(self, name_map: Mapping[str, str]) -> Model:
        """Return a copy of the model with its features renamed according to ``name_map``."""
        return replace(
            self,
            fills={
                name_map[name]: fill_value for name, fill_value in self.fills.items()
            },
            importances={
                name_map[name]: importance
                for name, importance in self.importances.items()
            },
            bases=[
                replace(base, model=base.model.renamed(name_map)) for base in self.bases
            ],
        )

    def matrix(self, columns: Mapping[str, np.ndarray], n_rows: int) -> np.ndarray:
        """Build the feature matrix, imputing missing columns and NaN values from ``fills``."""
        features = np.empty((n_rows, len(self.fills)))
        for feature_idx, (name, fill_value) in enumerate(self.fills.items()):
            column = columns.get(name, np.nan)
            features[:, feature_idx] = np.where(np.isnan(column), fill_value, column)
        return features


@dataclass(frozen=True, eq=False)
class BaseEstimator:
    """A weighted base model in a stacked ensemble."""

    name: str
    model: Model
    weight: float


class ScoringBatch:
    """Rows to score. Results are cached, so a model shared by stacks or outputs is evaluated once."""

    def __init__(self, columns: Mapping[str, np.ndarray], n_rows: int) -> None:
        self._columns = columns
        self._n_rows = n_rows
        self._known: dict[Model, np.ndarray] = {}

    def probabilities(self, model: Model) -> np.ndarray:
        """Return probabilities: one column for a binary model, otherwise one per class.

        Rows with an infinite feature value get NaN.
        """
        if model not in self._known:
            features = model.matrix(self._columns, self._n_rows)
            result = self._combine(model, features)
            result[np.isinf(features).any(axis=1)] = np.nan
            self._known[model] = result
        return self._known[model]

    def _combine(self, model: Model, features: np.ndarray) -> np.ndarray:
        scores = np.zeros(
            (self._n_rows, 1 if model.n_classes == 2 else model.n_classes)
        )
        for tree_idx, leaf_values in enumerate(model.trees.leaf_values(features)):
            scores[:, tree_idx % scores.shape[1]] += leaf_values
        for base in model.bases:
            scores += base.weight * self.probabilities(base.model)
        if model.combine == "mean":
            return scores / len(model.trees)
        if model.combine == "softmax":
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            return exp_scores / exp_scores.sum(axis=1, keepdims=True)
        return sigmoid(model.intercept + scores)
