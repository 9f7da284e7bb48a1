"""Score requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starsieve.operators import requests, scoring
from starsieve.streaming.dedup import LARGE_STATE_SETTINGS, deduplicate_stream
from starsieve.streaming.job import StreamingJob

RESPONSE_SCHEMA = (
    "request_id bigint, position int, status int, model_used string, classification string, "
    "confidence_score double, p_confirmed double"
)


class Responder(StreamingJob):
    """Responds to each request exactly once, even with duplicate or late deliveries.

    The state is the set of request IDs, distributed across the shuffle partitions. The file sink's
    metadata log hides files from uncommitted batches.
    """

    default_settings = LARGE_STATE_SETTINGS

    def __init__(
        self, spark: SparkSession, folder: str, models: scoring.Models
    ) -> None:
        super().__init__(spark, folder)
        self._models = models

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        validated_df = requests.validate(
            deduplicate_stream(stream, "request_id"), self._models
        )
        responses_df = scoring.score_requests(validated_df, self._models)
        return (
            responses_df.filter("position > 0 OR status != 200")
            .select(StructType.fromDDL(RESPONSE_SCHEMA).names)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/responses")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(RESPONSE_SCHEMA).parquet(
            f"{self.folder}/responses"
        )
