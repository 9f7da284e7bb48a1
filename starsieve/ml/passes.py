"""Passes over the cached training rows, each shared by all ensembles and folds being fitted.

A fit is a generator that yields a ``PassRequest`` for sums over all rows, receives the responses,
and eventually returns its result. One Spark job serves the pending requests of all fits. The sums
are integer-valued, so models do not depend on partitioning or aggregation order.

Training makes hundreds of short passes over cached state. This is the only place the library uses
an RDD, because an RDD pass has about half the fixed overhead of a DataFrame query.
"""

from __future__ import annotations

import gc
import math
import operator
from collections.abc import (
    Callable,
    Generator,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from dataclasses import dataclass
from functools import cache
from itertools import chain, groupby, islice
from typing import Any, TypeVar

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame

from starsieve.ml.codes import Block, FeatureEncoding
from starsieve.sources import files
from starsieve.workspace import get_shared_root, ship_package

T = TypeVar("T")

# Input with fewer partitions than cores is repartitioned, down to this many rows per partition.
MIN_PARTITION_ROWS = 700

# Every pass waits for its slowest task. To avoid skew, input with at least EVEN_PARTITION_ROWS rows
# per core is repartitioned evenly across cores, with up to about MAX_PARTITION_ROWS per partition.
EVEN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 1 << 21

# Partitions are coalesced if a task would otherwise process fewer tree-row pairs than this.
MIN_TASK_PAIRS = 50_000

# Maximum number of partial sums merged at each node of the tree aggregation.
FAN_IN = 64

# Up to this many totals are collected and searched on the driver, which is faster than launching
# another stage. Above that, the search runs on the executors.
MAX_DIRECT_COLLECT_TOTALS = 2

PERSISTS_PER_CHECKPOINT = 4

# Cached data is already pickled. A serialised storage level would serialise and compress it again,
# then reverse that on every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Each block's states are split into this many chunks, and a worker holds only one at a time.
STATE_CHUNKS_PER_BLOCK = 32

KeyedValues = Iterable[tuple[int, Any]]
Step = Callable[[Block, KeyedValues], KeyedValues]


@dataclass(frozen=True)
class PassRequest:
    """The computation that one fit requests from the next pass.

    For each block, a fit keeps one state per key, such as model margins. States can be iterated
    only once, in order. ``step`` first updates them, then ``measure`` returns the block's partial
    sums, which are aggregated by key. The response for each of the ``n_keys`` keys is
    ``search(key, total)``. ``n_trees`` is the number of trees that each row traverses.

    Persisting states costs about as much as a pass, so up to ``patience`` steps are recomputed on
    each pass before their result is persisted.
    """

    measure: Callable[[Block, KeyedValues], KeyedValues]
    search: Callable[[int, Any], Any]
    n_keys: int
    n_trees: int
    step: Step | None = None
    patience: int = 0


FitCoroutine = Generator[PassRequest, dict[int, Any], T]


def _serialize_unbatched(rdd: RDD) -> RDD:
    """Serialise elements individually. Otherwise ``zip`` would buffer 100 blocks at a time."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))


@cache
def _tune_worker_process() -> None:
    """Reduce allocation and GC overhead, which adds up over thousands of short tasks.

    After a large array is freed, glibc retains freed memory, avoiding repeated page faults for
    temporary arrays. Workers also run garbage collection after every task, so existing objects are
    frozen to avoid rescanning those of the imported modules.
    """
    np.empty(30 << 20, np.uint8)
    if TaskContext.get():
        gc.freeze()


def _encode_and_repartition(
    df: DataFrame, encoding: FeatureEncoding, n_rows: int
) -> RDD[Block]:
    """Encode the rows, repartitioning as needed to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if n_rows >= cores * EVEN_PARTITION_ROWS:
        n_partitions = cores * math.ceil(n_rows / (cores * MAX_PARTITION_ROWS))
    else:
        n_partitions = max(min(cores, n_rows // MIN_PARTITION_ROWS), 2)
        if (blocks := encoding.encode(df)).getNumPartitions() >= n_partitions:
            return blocks
    return encoding.encode(df.repartition(n_partitions, "key"))


def _pad_block(block: Block) -> list[Block | None]:
    """Pad a block to one element per state chunk, since ``zip`` requires equal element counts."""
    return [block, *[None] * (STATE_CHUNKS_PER_BLOCK - 1)]


def _with_cached_states(
    pairs: Iterable[tuple[Block | None, list]],
) -> Iterator[tuple[Block, Iterator]]:
    """Yield each block with a lazy iterator over its cached ``(fit_id, key, state)`` entries."""
    pairs = iter(pairs)
    for block, first_chunk in pairs:
        if block is not None:
            remaining_chunks = (
                chunk for _, chunk in islice(pairs, STATE_CHUNKS_PER_BLOCK - 1)
            )
            yield block, chain(first_chunk, chain.from_iterable(remaining_chunks))


def _apply_steps(
    block: Block, cached_states: Iterable[tuple], steps: Mapping[int, Sequence[Step]]
) -> Iterator[tuple[int, KeyedValues]]:
    """Apply each fit's steps and yield its states, which must be consumed before the next fit's."""
    groups, cached_fit_id, group = (
        groupby(cached_states, key=operator.itemgetter(0)),
        -1,
        (),
    )
    for fit_id in sorted(steps):
        while cached_fit_id < fit_id:
            cached_fit_id, group = next(groups, (math.inf, ()))
        states = (entry[1:] for entry in group) if cached_fit_id == fit_id else ()
        for step in steps[fit_id]:
            states = step(block, states)
        yield fit_id, states


def _build_state_chunks(
    pairs: Iterable[tuple], steps: Mapping, n_keys: int
) -> Iterator[list]:
    """Apply the steps to each block's states and yield the results in chunks for caching."""
    _tune_worker_process()
    for block, cached_states in _with_cached_states(pairs):
        entries = (
            (fit_id, *entry)
            for fit_id, states in _apply_steps(block, cached_states, steps)
            for entry in states
        )
        for _ in range(STATE_CHUNKS_PER_BLOCK - 1):
            yield list(islice(entries, math.ceil(n_keys / STATE_CHUNKS_PER_BLOCK)))
        yield list(entries)


def _sum_by_key(partial_sums: Iterable[tuple[Hashable, Any]]) -> dict:
    sums: dict = {}
    for key, partial_sum in partial_sums:
        sums[key] = sums[key] + partial_sum if key in sums else partial_sum
    return sums


class PassRunner:
    """Runs passes over encoded rows, cached and checkpointed once, and the fits' cached states."""

    def __init__(self, df: DataFrame, encoding: FeatureEncoding) -> None:
        self._spark = df.sparkSession
        self._context = df.sparkSession.sparkContext
        get_shared_root(self._spark)
        ship_package(self._spark)
        self._n_rows = max(view.binning.n_rows for view in encoding.views.values())
        blocks = _encode_and_repartition(df, encoding, self._n_rows).flatMap(_pad_block)
        self._blocks = _serialize_unbatched(blocks).persist(_STORAGE_LEVEL)
        self._blocks.checkpoint()
        self._blocks.count()
        self._n_partitions = max(self._blocks.getNumPartitions(), 1)
        self.task_rows = max(math.ceil(self._n_rows / self._n_partitions), 1)
        self._with_states = self._blocks.map(lambda block: (block, []))
        self._steps: dict[int, list[Step]] = {}
        self._stores: list[tuple[RDD, Broadcast]] = []
        self._n_stores = 0
        self._constants: list[Broadcast] = []

    def __enter__(self) -> PassRunner:
        return self

    def __exit__(self, *_: object) -> None:
        self._forget_stores(keep=0)
        self._forget(self._blocks)
        for constant in self._constants:
            constant.destroy()

    def broadcast(self, value: T) -> Broadcast[T]:
        """Broadcast a value needed by every pass. Its size must not depend on the row count."""
        self._constants.append(self._context.broadcast(value))
        return self._constants[-1]

    def _forget(self, rdd: RDD) -> None:
        rdd.unpersist()
        if checkpoint_dir := rdd.getCheckpointFile():
            files.delete(self._spark, checkpoint_dir)

    def _forget_stores(self, keep: int) -> None:
        while len(self._stores) > keep:
            states, steps = self._stores.pop(0)
            self._forget(states)
            steps.destroy()

    def _store_states(self, n_keys: int) -> None:
        """Have the next pass apply pending steps to the latest cached states and persist them."""
        if self._n_stores % PERSISTS_PER_CHECKPOINT == 0:
            self._forget_stores(keep=1)
        elif len(self._stores) > 1:
            self._stores[-2][0].unpersist()
        steps = self._context.broadcast(self._steps)
        states = _serialize_unbatched(
            self._with_states.mapPartitions(
                lambda pairs: _build_state_chunks(pairs, steps.value, n_keys)
            )
        )
        self._stores.append((states.persist(_STORAGE_LEVEL), steps))
        self._n_stores += 1
        if self._n_stores % PERSISTS_PER_CHECKPOINT == 0:
            states.checkpoint()
        self._with_states = self._blocks.zip(states)
        self._steps = {fit_id: [] for fit_id in self._steps}

    def _parts(self, pairs: RDD, requests: Mapping[int, PassRequest]) -> RDD:
        """Tree-aggregate down to at most ``FAN_IN`` partial sums per ``(0, fit_id, key)``."""
        steps, fan_in = self._steps, FAN_IN
        measure_fns = {fit_id: request.measure for fit_id, request in requests.items()}

        def aggregate_partition(
            partition_id: int, partition: Iterator[tuple]
        ) -> Iterable:
            _tune_worker_process()
            return _sum_by_key(
                ((partition_id // fan_in, fit_id, key), partial_sum)
                for block, cached_states in _with_cached_states(partition)
                for fit_id, states in _apply_steps(block, cached_states, steps)
                for key, partial_sum in measure_fns[fit_id](block, states)
            ).items()

        partial_sums = pairs.mapPartitionsWithIndex(aggregate_partition)
        n_groups = pairs.getNumPartitions()
        while (n_groups := math.ceil(n_groups / fan_in)) > 1:
            partial_sums = partial_sums.reduceByKey(
                operator.add, self._context.defaultParallelism
            ).map(lambda pair: ((pair[0][0] // fan_in, *pair[0][1:]), pair[1]))
        return partial_sums

    def answer(self, requests: Mapping[int, PassRequest]) -> dict[int, dict[int, Any]]:
        """Run one pass and return each request's responses by key."""
        self._steps = {
            fit_id: [*self._steps.get(fit_id, ()), *filter(None, [request.step])]
            for fit_id, request in requests.items()
        }
        n_trees = sum(request.n_trees for request in requests.values())
        n_totals = sum(request.n_keys for request in requests.values())
        n_tasks = max(self._n_rows * n_trees // MIN_TASK_PAIRS, 2)
        if any(
            len(self._steps[fit_id]) > request.patience
            for fit_id, request in requests.items()
        ):
            self._store_states(n_totals)
            n_tasks = self._n_partitions
        pairs = self._with_states
        if n_tasks < self._n_partitions:
            pairs = pairs.coalesce(n_tasks)
        search_fns = {fit_id: request.search for fit_id, request in requests.items()}

        def search(pair: tuple[tuple, Any]) -> tuple[int, int, Any]:
            _tune_worker_process()
            (_, fit_id, key), total = pair
            return fit_id, key, search_fns[fit_id](key, total)

        rdd = self._parts(pairs, requests)
        if n_totals <= MAX_DIRECT_COLLECT_TOTALS:
            results = map(search, _sum_by_key(rdd.collect()).items())
        else:
            n_tasks = min(n_totals, self._context.defaultParallelism)
            rdd = rdd.reduceByKey(operator.add, n_tasks, partitionFunc=sum).map(search)
            results = rdd.collect()
            rdd.cleanShuffleDependencies()
        responses: dict[int, dict[int, Any]] = {fit_id: {} for fit_id in requests}
        for fit_id, key, response in results:
            responses[fit_id][key] = response
        return responses

    def run(
        self,
        fits: Sequence[FitCoroutine[T]],
        after_pass: Callable[[], None] | None = None,
    ) -> list[T]:
        """Run all fits to completion using shared passes and return their results."""
        results: dict[int, T] = {}
        responses: Mapping[int, Any] = dict.fromkeys(range(len(fits)))
        while responses:
            requests = {}
            for fit_id, response in responses.items():
                try:
                    requests[fit_id] = fits[fit_id].send(response)
                except StopIteration as exc:
                    results[fit_id] = exc.value
            if after_pass:
                after_pass()
            responses = self.answer(requests) if requests else {}
        return [results[fit_id] for fit_id in range(len(fits))]
