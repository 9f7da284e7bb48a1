"""Distributed boosting with one Spark job per round, fitting a full tree per model in each pass.

Each round's splits are chosen on a new random sample of bounded size, as in stochastic gradient
boosting (Friedman, 2002). One pass then routes every training row through the new tree and computes
exact per-leaf sums, which determine the leaf values. The same pass samples the next round's rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast

from starsieve.ml.binning import Split
from starsieve.ml.codes import Block, BinLookup, ModelView
from starsieve.ml.ensemble import NO_CUT, BinnedTrees, Ensemble, hash_to_uniform
from starsieve.ml.growth import SplitCriterion, TrainingSample, TreeGrower, SplitLists
from starsieve.ml.journal import JournalEntry
from starsieve.ml.model import Model, gather
from starsieve.ml.passes import FitCoroutine, KeyedValues, PassRunner, PassRequest

# Each pass reapplies the trees added since margins were last persisted. These limits cap the rounds
# between persists and, beyond two rounds, the number of tree-row pairs recomputed per task.
ROUNDS_PER_PERSIST = 8
_MAX_RECOMPUTED_PAIRS = 1 << 21

# Trees are applied in batches of about this many tree-row pairs, to fit in the CPU cache.
_PAIRS_PER_BATCH = 1 << 17

# Models are boosted in groups of this size. A group shares one row sample and one task that
# searches it for the next trees' splits.
MODEL_GROUP_SIZE = 6


class Loss(ABC):
    """A model's loss function and its state before a round. ``start`` is the initial margin."""

    start: float = 0.0
    is_done: bool = False

    @abstractmethod
    def amounts(
        self, label: np.ndarray, margin: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the two statistics per sampled row that are used to choose splits."""

    @abstractmethod
    def terms(self, label: np.ndarray, margin: np.ndarray) -> Iterable[np.ndarray]:
        """Return integer-valued terms per row, whose sums determine the leaf values."""

    @abstractmethod
    def settle(self, sums: np.ndarray) -> tuple[np.ndarray, Loss]:
        """Return the leaf values and updated loss, given the sums by term, label and leaf."""


class _Router(NamedTuple):
    """``SplitLists`` expressed in the shared codes, so rows can be routed without binning.

    ``column`` indexes the code matrix stacked with a copy decremented by 1, in which missing values
    wrap around to the maximum. A split sends rows with a code above ``last_code`` to the right.
    """

    parent: np.ndarray
    column: np.ndarray
    last_code: np.ndarray

    @classmethod
    def of(
        cls, trees: SplitLists, last_codes: np.ndarray, gap_bins: np.ndarray
    ) -> _Router:
        """Build a router for one tree per model from the models' ``BinLookup`` fields."""
        model = np.arange(len(last_codes))[:, None]
        is_split = trees.cut != NO_CUT
        missing_goes_right = gap_bins[model, trees.column] > trees.cut
        last_code = (
            last_codes[model, trees.column, trees.cut * is_split] - missing_goes_right
        )
        last_code[~is_split] = np.iinfo(last_code.dtype).max
        column = (trees.column + missing_goes_right * gap_bins.shape[1]).astype(
            np.uint16
        )
        return cls(trees.parent, column, last_code)

    def part(self, lines: slice) -> _Router:
        return _Router(*(field[lines] for field in self))

    def leaves(self, block: Block) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one array per tree."""
        codes = np.concatenate([block.codes, block.codes - 1])
        batch_size = max(_PAIRS_PER_BATCH // max(block.n_rows, 1), 1)
        for start in range(0, len(self.parent), batch_size):
            parent, column, last_code = (
                field[start : start + batch_size].T for field in self
            )
            leaf = np.zeros((parent.shape[1], block.n_rows), parent.dtype)
            for split in range(len(parent)):
                goes_right = codes[column[split]] > last_code[split, :, None]
                goes_right &= leaf == parent[split, :, None]
                np.maximum(
                    leaf,
                    goes_right.view(np.uint8) * leaf.dtype.type(split + 1),
                    out=leaf,
                )
            yield from leaf


_MarginUpdate = tuple[_Router, np.ndarray]


def _apply_margin_updates(
    moves: Sequence[_MarginUpdate], block: Block, margins: np.ndarray
) -> np.ndarray:
    """Return the margins, by model and row, after adding the given rounds' leaf values in order."""
    margins = margins.copy()
    for row_slice, chunk in block.stretches():
        for router, values in moves:
            leaves = router.leaves(chunk)
            for margin, leaf_values, leaf in zip(
                margins[:, row_slice], values, leaves, strict=True
            ):
                margin += gather(leaf_values, leaf)
    return margins


class _BoostingState(NamedTuple):
    """Margins before the latest tree and leaf indices in that tree, if any, by model and row."""

    margins: np.ndarray
    leaves: np.ndarray


def _init_state(
    starts: np.ndarray, moves: Sequence[_MarginUpdate], block: Block, _: None
) -> _BoostingState:
    """Initialise margins from the rows' priors, or ``starts`` if absent, and apply ``moves``."""
    initial = block.prior if len(block.prior) else starts[:, None]
    margins = _apply_margin_updates(
        moves, block, np.broadcast_to(initial, (len(starts), block.n_rows))
    )
    return _BoostingState(margins, np.empty((0, block.n_rows), np.uint8))


def _advance_state(
    values: np.ndarray | None, router: _Router, block: Block, state: _BoostingState
) -> _BoostingState:
    """Add the current leaf values to the margins and route the rows through the next trees."""
    margins = state.margins if values is None else np.empty_like(state.margins)
    leaves = np.empty(margins.shape, router.parent.dtype)
    for row_slice, chunk in block.stretches():
        for model, leaf in enumerate(router.leaves(chunk)):
            idx = model, row_slice
            leaves[idx] = leaf
            if values is not None:
                np.add(
                    state.margins[idx],
                    gather(values[model], state.leaves[idx]),
                    margins[idx],
                )
    return _BoostingState(margins, leaves)


def _init_group_states(
    lines: Sequence[slice],
    starts: np.ndarray,
    moves: Sequence[_MarginUpdate],
    block: Block,
    _: KeyedValues,
) -> KeyedValues:
    for group_no, group_slice in enumerate(lines):
        updates = [
            (router.part(group_slice), values[group_slice]) for router, values in moves
        ]
        yield group_no, _init_state(starts[group_slice], updates, block, None)


def _advance_group_states(
    lines: Sequence[slice],
    values: np.ndarray | None,
    router: _Router,
    block: Block,
    before: KeyedValues,
) -> KeyedValues:
    for group_no, state in before:
        group_slice = lines[group_no]
        group_values = None if values is None else values[group_slice]
        yield group_no, _advance_state(
            group_values, router.part(group_slice), block, state
        )


@dataclass(frozen=True, eq=False)
class _GroupStats:
    """A model group's leaf sums, and chunks of its sampled rows with their margins."""

    sums: np.ndarray
    pieces: list[tuple[np.ndarray, ...]]

    def __add__(self, other: _GroupStats) -> _GroupStats:
        non_empty = [chunk for chunk in other.pieces if chunk[-1].size]
        return _GroupStats(self.sums + other.sums, self.pieces + non_empty)

    def drawn(self) -> tuple[Block, np.ndarray]:
        """Return the sampled rows and margins, sorted by key to be independent of partitioning."""
        *arrays, margins = (
            np.concatenate(parts, axis=-1) for parts in zip(*self.pieces, strict=True)
        )
        order = Block(*arrays).key.argsort()
        return Block(*arrays).take(order), margins.take(order, axis=1)


@dataclass(frozen=True, eq=False)
class _ModelGroup:
    """A group of models in one pass, with any latest trees and the next round's sampling settings.

    A model samples the training rows whose uniform hash is below its fraction in ``shares``.
    """

    lines: slice
    model_nos: Sequence[int]
    losses: Sequence[Loss]
    shares: Sequence[float]
    router: _Router | None
    seed: np.uint64

    def _leaf_sums(
        self, block: Block, margins: np.ndarray, leaves: np.ndarray
    ) -> Iterator[np.ndarray]:
        n_leaves = self.router.parent.shape[1] + 1
        for model_no, loss, margin, leaf in zip(
            self.model_nos, self.losses, margins, leaves
        ):
            rows = block.rows_of(model_no)
            label = gather(block.label, rows)
            flat_idx = label * n_leaves + gather(leaf, rows)
            terms = loss.terms(label, gather(margin, rows))
            sums = [np.bincount(flat_idx, term, 2 * n_leaves) for term in terms]
            yield np.reshape(sums, (-1, 2, n_leaves))

    def survey(self, block: Block, state: _BoostingState) -> _GroupStats:
        margins, leaves = state
        sums = np.array(
            [*self._leaf_sums(block, margins, leaves)] if self.router else [], np.int64
        )
        sampled_rows = np.flatnonzero(
            hash_to_uniform(block.key + self.seed) < max(self.shares)
        )
        return _GroupStats(
            sums, [(*block.take(sampled_rows), margins.take(sampled_rows, axis=1))]
        )

    def examples(self, stats: _GroupStats) -> tuple[np.ndarray, list[TrainingSample]]:
        """Return the sampled codes and each model's training sample after the latest trees."""
        (sampled_block, margins), losses = stats.drawn(), self.losses
        if self.router:
            values, losses = _finalize_round(losses, stats.sums)
            margins = _apply_margin_updates(
                [(self.router, values)], sampled_block, margins
            )
        uniforms = hash_to_uniform(sampled_block.key + self.seed)
        samples = []
        for model_no, loss, margin, fraction in zip(
            self.model_nos, losses, margins, self.shares
        ):
            rows = sampled_block.rows_of(model_no)
            rows = rows[uniforms[rows] < (0 if loss.is_done else fraction)]
            samples.append(
                TrainingSample(
                    rows, *loss.amounts(sampled_block.label[rows], margin[rows])
                )
            )
        return sampled_block.codes, samples


def _collect_group_stats(
    teams: Sequence[_ModelGroup], block: Block, standings: KeyedValues
) -> KeyedValues:
    for group_no, state in standings:
        for row_slice, chunk in block.stretches():
            chunk_state = _BoostingState(*(field[:, row_slice] for field in state))
            yield group_no, teams[group_no].survey(chunk, chunk_state)


def _finalize_round(
    losses: Sequence[Loss], sums: np.ndarray
) -> tuple[np.ndarray, list[Loss]]:
    """Compute each model's leaf values and updated loss, skipping models that have stopped."""
    values = np.zeros((len(losses), sums.shape[-1]))
    next_losses = list(losses)
    for model, loss in enumerate(losses):
        if not loss.is_done:
            values[model], next_losses[model] = loss.settle(sums[model])
    return values, next_losses


class BoostingHistory(NamedTuple):
    """One model's trees, with exact sums over all its training rows by term, label and node."""

    trees: BinnedTrees
    sums: np.ndarray

    @classmethod
    def of(cls, splits: SplitLists, leaf_sums: np.ndarray) -> BoostingHistory:
        n_splits = (splits.cut != NO_CUT).sum(axis=1)
        ends = np.cumsum(2 * n_splits + 1)
        roots, n_nodes = ends - 2 * n_splits - 1, ends[-1]
        column = np.zeros(n_nodes, np.int16)
        cut = np.full(n_nodes, NO_CUT, np.uint8)
        left = np.arange(n_nodes)
        leaf_to_node = roots[:, None].repeat(leaf_sums.shape[-1], axis=1)
        internal_nodes = []
        for split in range(n_splits.max()):
            tree = np.flatnonzero(n_splits > split)
            parent = splits.parent[tree, split]
            internal_nodes.append(nodes := leaf_to_node[tree, parent])
            column[nodes], cut[nodes] = (
                splits.column[tree, split],
                splits.cut[tree, split],
            )
            left[nodes] = leaf_to_node[tree, parent] = roots[tree] + 2 * split + 1
            leaf_to_node[tree, split + 1] = left[nodes] + 1

        sums = np.zeros((n_nodes, *leaf_sums.shape[1:-1]), np.int64)
        leaf_exists = np.arange(leaf_sums.shape[-1]) <= n_splits[:, None]
        sums[leaf_to_node[leaf_exists]] = np.moveaxis(leaf_sums, -1, 1)[leaf_exists]
        for nodes in reversed(internal_nodes):
            sums[nodes] = sums[left[nodes]] + sums[left[nodes] + 1]
        return cls(BinnedTrees(roots, column, cut, left), np.moveaxis(sums, 0, -1))


@dataclass(frozen=True, kw_only=True)
class Booster(Ensemble):
    """Base class for boosting: each round fits one tree to the residual error of earlier rounds.

    ``split_rows`` is the expected sample size for choosing splits. Training rows are resampled in
    every round, and all of them are used if there are at most ``split_rows``.
    Leaf values, weights and importances always come from all training rows.
    """

    n_rounds: int
    max_depth: int
    split_rows: int = 4096

    def __post_init__(self) -> None:
        self._require(1, "n_rounds", "max_depth", "split_rows")

    @property
    @abstractmethod
    def leaf_limit(self) -> int:
        """The maximum number of leaves per tree."""

    @abstractmethod
    def criteria(self) -> Sequence[SplitCriterion]:
        """Return the split criteria in order; each is a fallback if earlier ones allow no split."""

    @abstractmethod
    def first_loss(self, view: ModelView) -> Loss:
        """Return a model's loss before its first round."""

    @abstractmethod
    def finish(self, view: ModelView, history: BoostingHistory) -> Model:
        """Build the final model from the boosting history."""

    def _search(
        self,
        lookups: Broadcast[list[BinLookup]],
        teams: Sequence[_ModelGroup],
        group_no: int,
        stats: _GroupStats,
    ) -> tuple[np.ndarray, ...]:
        """Grow a group's next trees and return its leaf sums followed by the trees' fields."""
        codes, samples = teams[group_no].examples(stats)
        grower = TreeGrower(
            lookups.value[teams[group_no].lines], self.max_depth, self.leaf_limit
        )
        trees = SplitLists.unsplit(len(samples), self.leaf_limit)
        for criterion in self.criteria():
            unsplit = (trees.cut[:, 0] == NO_CUT) & [
                len(sample.rows) > 1 for sample in samples
            ]
            if unsplit.any():
                for field, new_field in zip(
                    trees, grower.grow(codes, samples, criterion)
                ):
                    field[unsplit] = new_field[unsplit]
        return stats.sums, *trees

    def play(
        self, runner: PassRunner, views: Sequence[ModelView], log: list[JournalEntry]
    ) -> FitCoroutine[list[BoostingHistory]]:
        """Boost all models in shared passes, after replaying the rounds recorded in ``log``."""
        lookups = runner.broadcast([view.lookup for view in views])
        model_nos, last_codes, missing_bins = zip(
            *(view.lookup for view in views), strict=True
        )
        build_router = partial(
            _Router.of, last_codes=np.stack(last_codes), gap_bins=np.stack(missing_bins)
        )
        fractions = [self.split_rows / view.binning.n_rows for view in views]
        losses = [self.first_loss(view) for view in views]
        round_counts = np.zeros(len(views), int)
        group_slices = [
            slice(start, start + MODEL_GROUP_SIZE)
            for start in range(0, len(views), MODEL_GROUP_SIZE)
        ]

        def apply_entry(entry: JournalEntry) -> _MarginUpdate:
            round_counts[:] += [not loss.is_done for loss in losses]
            values, losses[:] = _finalize_round(losses, entry["sums"])
            return build_router(SplitLists(*map(entry.get, SplitLists._fields))), values

        def build_groups(trees: SplitLists | None) -> Iterator[_ModelGroup]:
            rng = np.random.default_rng([self.seed, len(log) + bool(trees)])
            router = trees and build_router(trees)
            seed = rng.integers(1 << 64, dtype=np.uint64)
            for group_slice in group_slices:
                group_router = router and router.part(group_slice)
                yield _ModelGroup(
                    group_slice,
                    model_nos[group_slice],
                    losses[group_slice],
                    fractions[group_slice],
                    group_router,
                    seed,
                )

        max_recompute_rounds = 2 + _MAX_RECOMPUTED_PAIRS // (
            runner.task_rows * len(views)
        )
        initial_margins = np.array([loss.start for loss in losses])
        step = partial(
            _init_group_states,
            group_slices,
            initial_margins,
            list(map(apply_entry, log)),
        )
        trees, persist_delay = None, 0
        while len(log) < self.n_rounds and not all(loss.is_done for loss in losses):
            groups = list(build_groups(trees))
            collect_stats = partial(_collect_group_stats, groups)
            find_splits = partial(self._search, lookups, groups)
            results = yield PassRequest(
                collect_stats, find_splits, len(groups), len(views), step, persist_delay
            )
            sums, *tree_fields = map(
                np.concatenate, zip(*map(results.get, range(len(groups))), strict=True)
            )
            values, persist_delay = (
                None,
                min(ROUNDS_PER_PERSIST, max_recompute_rounds) - 1,
            )
            if trees:
                log.append({**trees._asdict(), "sums": sums})
                _, values = apply_entry(log[-1])
            trees = SplitLists(*tree_fields)
            step = partial(
                _advance_group_states, group_slices, values, build_router(trees)
            )

        fields = *SplitLists._fields, "sums"
        *split_arrays, sums = (
            np.stack([entry[name] for entry in log], axis=1) for name in fields
        )
        return [
            BoostingHistory.of(
                SplitLists(*(field[model, :n] for field in split_arrays)),
                sums[model, :n],
            )
            for model, n in enumerate(round_counts)
        ]

    def fit(
        self,
        runner: PassRunner,
        views: Mapping[Split, ModelView],
        log: list[JournalEntry],
    ) -> FitCoroutine[dict[Split, Model]]:
        histories = yield from self.play(runner, list(views.values()), log)
        return dict(
            zip(views, map(self.finish, views.values(), histories), strict=True)
        )
