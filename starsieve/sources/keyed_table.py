"""A merge-on-read Parquet table that supports idempotent batch upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsieve.sources import files
from starsieve.sources.sinks import write_table
from starsieve.workspace import run_concurrently

_COMMITTED = "_COMMITTED"


class KeyedTable:
    """A table whose upsert cost depends on the batch size rather than the table size.

    Each batch is written to its own ``changes-<n>`` directory and becomes visible once its commit
    marker is written. An interrupted write leaves the previous version readable, and a replayed
    batch is skipped. Reads apply ``merge``, which must return one row per key, to the latest
    ``snapshot-<n>`` and any later changes. A directory superseded by two snapshots is deleted if
    this instance wrote it; directories from earlier runs are left to the storage retention policy.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Callable[[DataFrame], DataFrame],
        changes_per_snapshot: int = 20,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._merge = merge
        self._changes_per_snapshot = changes_per_snapshot
        self._written: list[str] = []

    def _committed(self, prefix: str) -> list[int]:
        markers = files.glob(self._spark, f"{self._folder}/{prefix}-*/{_COMMITTED}")
        return sorted(
            int(marker.split("/")[-2].removeprefix(f"{prefix}-")) for marker in markers
        )

    def _path(self, prefix: str, batch: int) -> str:
        return f"{self._folder}/{prefix}-{batch:09d}"

    def _commit(
        self, batches: Sequence[DataFrame], prefix: str, start_batch: int
    ) -> None:
        dfs_by_path = {
            self._path(prefix, batch): df
            for batch, df in enumerate(batches, start_batch)
        }
        run_concurrently(
            self._spark,
            [partial(write_table, dfs_by_path[path], path) for path in dfs_by_path],
        )
        for path in dfs_by_path:
            files.write_text(self._spark, f"{path}/{_COMMITTED}", "")
            self._written.append(path)

    def _add(self, batches: Sequence[DataFrame], start_batch: int) -> None:
        self._commit(batches, "changes", start_batch)
        if len(self._current()[1]) >= self._changes_per_snapshot:
            self.compact()

    def _current(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and the changes committed after it."""
        snapshot_ids = self._committed("snapshot")[-1:]
        change_ids = [
            batch for batch in self._committed("changes") if [batch] > snapshot_ids
        ]
        return (
            [self._path("snapshot", batch) for batch in snapshot_ids],
            [self._path("changes", batch) for batch in change_ids],
        )

    def next_batch(self) -> int:
        return max([-1, *self._committed("snapshot"), *self._committed("changes")]) + 1

    def exists(self) -> bool:
        return self.next_batch() > 0

    def upsert(self, changes_df: DataFrame, batch: int | None = None) -> bool:
        """Upsert rows under the given or next batch ID. Return False if already committed."""
        next_batch = self.next_batch()
        if batch is not None and batch < next_batch:
            return False
        self._add([changes_df], next_batch if batch is None else batch)
        return True

    def upsert_each(self, batches: Sequence[DataFrame]) -> None:
        """Upsert multiple batches, writing them concurrently and committing them in order."""
        self._add(batches, self.next_batch())

    def compact(self) -> None:
        """Compact pending changes into a snapshot that any Parquet reader can use directly."""
        snapshot_paths, change_paths = self._current()
        if not change_paths:
            return
        # Retain the current snapshot and changes, which may still have active readers.
        stale_paths = [
            path
            for path in self._written
            if path not in (*snapshot_paths, *change_paths)
        ]
        self._commit([self.read()], "snapshot", self.next_batch() - 1)
        for path in stale_paths:
            files.delete(self._spark, path)
            self._written.remove(path)

    def read(self) -> DataFrame:
        snapshot_paths, change_paths = self._current()
        if not snapshot_paths and not change_paths:
            raise FileNotFoundError(f"nothing has been stored in {self._folder}")
        df = self._spark.read.parquet(*snapshot_paths, *change_paths)
        return self._merge(df) if change_paths else df
