"""Random projection forest with overlapping splits (spill trees).

Each node splits its vectors by a random hyperplane through the origin; vectors near the hyperplane
spill to both children. Hyperplanes are derived from the seed and the node's path, so any task can
route any vector without a stored tree. The collision probability of a pair depends only on its
angle.

Several trees share their upper levels, called a *trunk*. Each terminal node of a trunk is a *fork*,
below which the trees continue as independent subtrees (*crowns*). A vector therefore only needs to
be shuffled to its forks rather than to each of its leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from starsieve.llm.arrays import splitmix64

_NUM_DIRECTIONS = 1024
_GRID_STEP = 2.0**-16
_MIN_DEPTH = 2
_MIN_TREES = 8
_SUBTREES_PER_TRUNK = 3
_SUBTREE_DEPTH = 5
_ROW_BATCH_SIZE = 2048


def _round_to_grid(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _GRID_STEP) * _GRID_STEP


@lru_cache(maxsize=4)
def _sample_directions_and_roots(
    seed: int, width: int, trunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared pool of projection directions and the root node id of each trunk."""
    rng = np.random.default_rng([seed, width])
    directions = _round_to_grid(rng.standard_normal((width, _NUM_DIRECTIONS)))
    return directions, rng.integers(1 << 63, size=trunks, dtype=np.uint64)


def separation_probability(cosine: float, spill: float) -> float:
    """Return the probability that one split separates a pair with the given cosine similarity.

    The mean and the half difference of the pair's projections are independent normal variables.
    The pair shares no child node if the absolute half difference exceeds the absolute mean by more
    than ``spill``.
    """
    mean_std = math.sqrt((1 + cosine) / 2)
    half_diff_std = math.sqrt(max(1 - cosine, 1e-12) / 2)
    step = 0.002
    z_values = np.arange(step / 2, 6, step)
    density = np.exp(-(z_values**2) / 2) * math.sqrt(2 / math.pi)
    tail_probs = [
        math.erfc((spill + mean_std * z) / half_diff_std / math.sqrt(2))
        for z in z_values
    ]
    return float(density @ tail_probs) * step


# Parallel arrays of row indices and the ids of the nodes those rows are routed to.
Routes = tuple[np.ndarray, np.ndarray]


def _init_routes(num_rows: int, nodes: np.ndarray) -> Routes:
    return np.repeat(np.arange(num_rows), len(nodes)), np.tile(nodes, num_rows)


def _concat_routes(batches: Iterator[Routes]) -> Routes:
    """Concatenate the routes of consecutive row batches, returning node ids as signed integers."""
    rows = [np.zeros(0, np.int64)]
    nodes = [np.zeros(0, np.uint64)]
    for batch_idx, (batch_rows, batch_nodes) in enumerate(batches):
        rows.append(batch_rows + batch_idx * _ROW_BATCH_SIZE)
        nodes.append(batch_nodes)
    return np.concatenate(rows), np.concatenate(nodes).view(np.int64)


@dataclass(frozen=True)
class ProjectionForest:
    """Routes unit vectors to tree nodes. Vectors of different dimensions never share a node.

    Projection inputs are rounded to a fixed grid so that dot products are exact. A vector is
    therefore routed to the same nodes regardless of how rows are batched.
    """

    trunks: int
    trunk_depth: int
    crowns: int
    crown_depth: int
    spill: float
    seed: int

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        cosine: float,
        recall: float,
        leaf_size: int,
        spill: float,
        seed: int,
    ) -> ProjectionForest:
        """Create a forest that meets the target ``leaf_size`` and ``recall`` at ``cosine``."""
        shrink_factor = 2 / (1 + math.erf(spill / math.sqrt(2)))
        depth = max(
            math.ceil(math.log(max(num_vectors / leaf_size, 1), shrink_factor)),
            _MIN_DEPTH,
        )
        crown_depth = min(depth - _MIN_DEPTH, _SUBTREE_DEPTH)
        trunk_depth = depth - crown_depth
        crowns = _SUBTREES_PER_TRUNK if crown_depth else 1
        collision_prob = 1 - separation_probability(cosine, spill)
        trunk_recall = collision_prob**trunk_depth * (
            1 - (1 - collision_prob**crown_depth) ** crowns
        )
        trunks = max(
            math.log(1 - recall, max(1 - trunk_recall, 1e-12)), _MIN_TREES / crowns
        )
        return cls(math.ceil(trunks), trunk_depth, crowns, crown_depth, spill, seed)

    def waves(self, max_copies: float) -> list[slice]:
        """Batch the trunks so a vector reaches at most about ``max_copies`` forks per batch."""
        forks_per_trunk = (1 + math.erf(self.spill / math.sqrt(2))) ** self.trunk_depth
        wave_size = max(int(max_copies / forks_per_trunk), 1)
        return [
            slice(start, start + wave_size)
            for start in range(0, self.trunks, wave_size)
        ]

    def _projections(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        directions, _ = _sample_directions_and_roots(
            self.seed, unit_vectors.shape[1], self.trunks
        )
        for start in range(0, len(unit_vectors), _ROW_BATCH_SIZE):
            yield _round_to_grid(
                unit_vectors[start : start + _ROW_BATCH_SIZE]
            ) @ directions

    def _descend(
        self, projections: np.ndarray, routes: Routes, num_levels: int
    ) -> Routes:
        rows, nodes = routes
        for _ in range(num_levels):
            margins = projections[rows, nodes % _NUM_DIRECTIONS]
            go_left = margins <= self.spill
            go_right = margins > -self.spill
            rows = np.concatenate([rows[go_left], rows[go_right]])
            nodes = splitmix64(np.concatenate([nodes[go_left], ~nodes[go_right]]))
        return rows, nodes

    def _through_trunks(
        self, projections: np.ndarray, width: int, trunks: slice
    ) -> Routes:
        roots = _sample_directions_and_roots(self.seed, width, self.trunks)[1][trunks]
        return self._descend(
            projections, _init_routes(len(projections), roots), self.trunk_depth
        )

    def _through_crowns(self, projections: np.ndarray, routes: Routes) -> Routes:
        rows, forks = routes
        roots = splitmix64(
            forks[:, None] + np.arange(self.crowns, dtype=np.uint64)
        ).ravel()
        return self._descend(
            projections, (rows.repeat(self.crowns), roots), self.crown_depth
        )

    def forks(self, unit_vectors: np.ndarray, trunks: slice = slice(None)) -> Routes:
        """Route each row to its forks in the given trunks."""
        batches = self._projections(unit_vectors)
        return _concat_routes(
            self._through_trunks(batch, unit_vectors.shape[1], trunks)
            for batch in batches
        )

    def leaves_below(self, fork: int, unit_vectors: np.ndarray) -> Routes:
        """Route each row to its leaves under the given fork."""
        start_nodes = np.array([fork], np.int64).view(np.uint64)
        return _concat_routes(
            self._through_crowns(batch, _init_routes(len(batch), start_nodes))
            for batch in self._projections(unit_vectors)
        )

    def route(self, unit_vectors: np.ndarray) -> Routes:
        """Route each row to its leaves across the whole forest."""
        return _concat_routes(
            self._through_crowns(
                batch, self._through_trunks(batch, unit_vectors.shape[1], slice(None))
            )
            for batch in self._projections(unit_vectors)
        )
