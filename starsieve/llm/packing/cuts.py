"""Minimum-cost splitting of concatenated documents into windows, by dynamic programming."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np

from starsieve.llm.arrays import lengths_to_offsets, lengths_to_parent_indices


@dataclass(frozen=True)
class CutCosts:
    """Costs of cutting inside a document, in padding tokens. Cuts between documents cost nothing.

    Only sentences longer than ``long_sentence`` tokens can be truncated, at multiples of that size.
    """

    sentence: int = 32
    truncation: int = 256
    long_sentence: int = 256

    def candidates(
        self, document_offsets: np.ndarray, sentence_offsets: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted candidate cut positions and their costs, given all boundary offsets."""
        boundaries = np.union1d(document_offsets, sentence_offsets)
        stride = min(self.long_sentence, window)
        counts = (np.diff(boundaries) - 1) // stride + 1
        segment_ids = lengths_to_parent_indices(counts)
        steps = np.arange(len(segment_ids)) - lengths_to_offsets(counts)[segment_ids]
        positions = np.append(boundaries[segment_ids] + steps * stride, boundaries[-1])
        costs = np.append(np.where(steps > 0, self.truncation, self.sentence), 0)
        costs[np.searchsorted(positions, document_offsets)] = 0
        return positions, costs


def find_optimal_cuts(
    positions: np.ndarray, costs: np.ndarray, window: int
) -> np.ndarray:
    """Return the cut positions, including both endpoints, that minimise padding plus cut costs.

    Let ``best[j]`` be the minimum cost up to a cut at ``positions[j]``. A window from i to j adds
    ``window - positions[j] + positions[i]`` padding tokens, so ``best[j] + positions[j]`` is the
    minimum of ``best[i] + positions[i]`` over the preceding window, plus ``window + costs[j]``. A
    monotonic queue gives this sliding-window minimum in amortised constant time.
    """
    queue = deque([(0, int(positions[0]))])
    predecessors = {}
    for position, cost in zip(positions[1:].tolist(), costs[1:].tolist(), strict=True):
        while queue[0][1] < position - window:
            queue.popleft()
        total_cost, predecessors[position] = queue[0]
        total_cost += window + cost
        while queue[-1][0] >= total_cost:
            queue.pop()
        queue.append((total_cost, position))
    cuts = [int(positions[-1])]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return np.array(cuts[::-1])
