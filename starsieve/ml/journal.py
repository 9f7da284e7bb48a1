"""Checkpointing of completed trees so that an interrupted fit can be resumed."""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from starsieve.functions.text import quoted
from starsieve.sources import files

# Named arrays describing one boosting round or one batch of a forest's trees.
JournalEntry = Mapping[str, np.ndarray]


class StaleCheckpointError(ValueError):
    """The checkpoint was created from different data or settings."""


class FitPaused(Exception):
    """The fit reached the journal's ``pause_after`` limit. A later attempt can resume it."""


def data_fingerprint(df: DataFrame) -> list[int]:
    """Return the row count and an order-independent hash of the rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(
        f"{name}, isnull({name})" for name in map(quoted, df.columns)
    )
    return list(df.selectExpr("count(*)", f"bit_xor(xxhash64({hash_inputs}))").first())


class TrainingJournal:
    """Manages a checkpoint directory for one training attempt.

    Each ensemble appends entries to its ``log``. At each checkpoint interval, new entries are
    written as a segment, which is then committed to ``progress.json``. An interruption therefore
    always leaves a consistent state and loses at most ``checkpoint_interval`` passes.

    A checkpoint from different data or settings is rejected, or discarded if ``start_over`` is set.
    With ``pause_after``, the fit raises ``FitPaused`` once that many entries are stored in total.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        checkpoint_interval: int = 25,
        start_over: bool = False,
        pause_after: int | None = None,
    ) -> None:
        self._spark, self._folder = spark, checkpoint_dir
        self._every = checkpoint_interval
        self._start_over = start_over
        self._pause_after = pause_after
        self._progress: dict[str, Any] = {}
        self._logs: dict[int, list[JournalEntry]] = defaultdict(list)
        self._attempts: dict[int, list[int]] = defaultdict(list)
        self._passes = 0

    def begin(self, fingerprint: Mapping[str, Any]) -> None:
        """Start an attempt, restoring all entries previously stored under this fingerprint."""
        progress = files.read_committed_json(
            self._spark, f"{self._folder}/progress.json"
        )
        if progress and progress["fingerprint"] != fingerprint:
            if not self._start_over:
                raise StaleCheckpointError(
                    f"{self._folder} holds a fit of other data or settings"
                )
            progress = None
        self._progress = progress or {
            "fingerprint": fingerprint,
            "attempts": 0,
            "segments": [],
        }
        for segment_id, attempt in enumerate(self._progress["segments"]):
            self._read_segment(segment_id, attempt)
        self._progress["attempts"] += 1
        self._publish()

    def log(self, fit_id: int) -> list[JournalEntry]:
        """Return the mutable list of entries that an ensemble appends to."""
        return self._logs[fit_id]

    def attempts(self, fit_id: int) -> list[int]:
        """Return the 1-based attempt number that produced each of an ensemble's stored entries."""
        return self._attempts[fit_id]

    def after_pass(self) -> None:
        self._passes += 1
        n_entries = sum(map(len, self._logs.values()))
        should_pause = self._pause_after is not None and n_entries >= self._pause_after
        if should_pause or self._passes % self._every == 0:
            self.store()
        if should_pause:
            raise FitPaused(f"paused with {n_entries} entries in {self._folder}")

    def store(self) -> None:
        """Write any pending entries to a new segment and commit it."""
        arrays = {
            f"{fit_id}/{entry_idx}/{name}": array
            for fit_id, log in self._logs.items()
            for entry_idx in range(len(self._attempts[fit_id]), len(log))
            for name, array in log[entry_idx].items()
        }
        if not arrays:
            return
        buffer = io.BytesIO()
        segments = self._progress["segments"]
        np.savez(buffer, **arrays)
        files.write_bytes(
            self._spark, self._segment_path(len(segments)), buffer.getvalue()
        )
        segments.append(self._progress["attempts"])
        self._publish()
        for fit_id, log in self._logs.items():
            self._attempts[fit_id] += segments[-1:] * (
                len(log) - len(self._attempts[fit_id])
            )

    def _publish(self) -> None:
        files.write_json_atomic(
            self._spark, f"{self._folder}/progress.json", self._progress
        )

    def _segment_path(self, segment_id: int) -> str:
        return f"{self._folder}/segment-{segment_id:05}.npz"

    def _read_segment(self, segment_id: int, attempt: int) -> None:
        entries: dict[tuple[int, int], dict] = defaultdict(dict)
        buffer = io.BytesIO(
            files.read_bytes(self._spark, self._segment_path(segment_id))
        )
        for key, array in np.load(buffer).items():
            fit_id, entry_idx, name = key.split("/")
            entries[int(fit_id), int(entry_idx)][name] = array
        for fit_id, entry_idx in sorted(entries):
            self._logs[fit_id].append(entries[fit_id, entry_idx])
            self._attempts[fit_id].append(attempt)
