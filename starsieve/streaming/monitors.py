"""Streaming aggregations that persist running counts to tables.

None of them uses a watermark, because late rows must count towards their event-time hour or day.
State is one row per group; only ``RequestTrafficMonitor`` also stores every request ID.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from starsieve.functions.times import utc_day, utc_hour
from starsieve.operators import metrics, requests, scoring
from starsieve.operators.requests import IS_ACCEPTED
from starsieve.operators.reshape import last_per_key
from starsieve.schema import RUN_KEY
from starsieve.sources.keyed_table import KeyedTable
from starsieve.streaming.dedup import LARGE_STATE_SETTINGS, deduplicate_stream
from starsieve.streaming.job import StreamingJob


class StreamingAggregator(StreamingJob):
    """A streaming aggregation that upserts the groups updated in each batch."""

    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = KeyedTable(
            spark, f"{folder}/counts", lambda df: last_per_key(df, self.keys, ["batch"])
        )

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per distinct combination of ``keys``."""

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        if not self._table.upsert(
            updates_df.selectExpr("*", f"{batch_id}L AS batch"), batch_id
        ):
            # This replayed batch is already stored, but Spark only commits state if it is consumed.
            updates_df.write.format("noop").mode("overwrite").save()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def result(self) -> DataFrame:
        return self._table.read().drop("batch")


class RunMetricsMonitor(StreamingAggregator):
    """Tracks confusion matrix counts and rates per run from a stream of predictions."""

    keys = RUN_KEY

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return metrics.confusion_metrics(stream, self.keys).selectExpr(
            *self.keys, "n_rows AS rows_seen", *metrics.CONFUSION_CELLS, *metrics.RATES
        )


class FormEntryMonitor(StreamingAggregator):
    """Tracks form entry counts and mean confidence per day, model and class."""

    keys = ("day", "model_used", "classification")

    def __init__(
        self, spark: SparkSession, folder: str, models: scoring.Models
    ) -> None:
        super().__init__(spark, folder)
        self._models = models

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            scoring.score_forms(stream, self._models)
            .withColumn("day", utc_day("submitted_at"))
            .groupBy(*self.keys)
            .agg(
                expr("count(*) AS entries"),
                expr("avg(confidence_score) AS mean_confidence"),
            )
        )


class RequestTrafficMonitor(StreamingAggregator):
    """Counts deliveries, unique requests, rejections and records per hour and endpoint."""

    keys = ("hour_start", "endpoint")
    default_settings = LARGE_STATE_SETTINGS

    def __init__(
        self, spark: SparkSession, folder: str, served: Collection[str]
    ) -> None:
        super().__init__(spark, folder)
        self._served = served

    def aggregate(self, stream: DataFrame) -> DataFrame:
        deliveries_df = stream.withColumn("hour_start", utc_hour("received_at"))
        validated_df = requests.validate(
            deduplicate_stream(deliveries_df, "request_id"), self._served
        )
        # Emit one event per delivery (null verdict), plus one per unique request (with a verdict).
        events_df = validated_df.select(*self.keys, "verdict", "n_records").unionByName(
            deliveries_df.select(*self.keys), allowMissingColumns=True
        )
        return events_df.groupBy(*self.keys).agg(
            expr("count_if(verdict IS NULL) AS deliveries"),
            expr("count(verdict) AS requests"),
            expr("count_if(verdict NOT IN ('accepted', 'unknown_model')) AS invalid"),
            expr("count_if(verdict = 'unknown_model') AS unknown_model"),
            expr(f"count_if({IS_ACCEPTED}) AS accepted"),
            expr(f"sum(IF({IS_ACCEPTED}, n_records, 0)) AS n_records"),
        )
