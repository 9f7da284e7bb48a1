"""Base class for streaming jobs that store their checkpoint and output in one directory."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_START_LOCK = threading.Lock()


@contextmanager
def _with_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset Spark configs so a query can copy them at startup."""
    with _START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamingJob(ABC):
    """A job that resumes from the checkpoint in its directory without double-counting rows."""

    # Spark configs applied at query startup, unless already set on the session.
    default_settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer configured with its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output of all completed batches."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``, or process available data and stop if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with _with_default_settings(self.spark, self.default_settings):
            return writer.trigger(**trigger).start()
