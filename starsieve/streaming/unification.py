"""Incrementally update unified tables from streams of catalog rows or downloaded files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starsieve.operators import depth, exports, unify
from starsieve.operators.reshape import last_per_key
from starsieve.schema import OBJECT_KEY, UNIFIED_COLUMNS
from starsieve.sources.keyed_table import KeyedTable
from starsieve.sources.settings import ColumnMap, LabelTerms
from starsieve.sources.sinks import write_table
from starsieve.streaming.job import StreamingJob
from starsieve.workspace import cached, run_concurrently


class CatalogUnifier(StreamingJob):
    """Builds the unified table from catalog streams mapped by ``unify.map_catalogs``.

    Raw depths are stored alongside the statistics used to infer their unit and are converted on
    read. A batch that changes the inferred unit therefore requires no rewrite.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._objects = KeyedTable(spark, f"{folder}/objects", unify.first_labelled)
        self._evidence = KeyedTable(
            spark,
            f"{folder}/depth_evidence",
            lambda df: depth.merge_depth_stats(df, ["mission"]),
        )

    def _store(self, mapped_df: DataFrame, batch_id: int) -> None:
        with cached(mapped_df):
            writes = [
                partial(
                    self._objects.upsert, unify.first_labelled(mapped_df), batch_id
                ),
                partial(
                    self._evidence.upsert,
                    depth.compute_depth_stats(mapped_df, ["mission"]),
                    batch_id,
                ),
            ]
            run_concurrently(mapped_df.sparkSession, writes)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.selectExpr(*UNIFIED_COLUMNS, "row_no").writeStream.foreachBatch(
            self._store
        )

    def result(self) -> DataFrame:
        units_df = unify.infer_mission_depth_units(self._evidence.read())
        objects_df = self._objects.read().selectExpr(*UNIFIED_COLUMNS, "row_no")
        return depth.convert_depths(objects_df, units_df, ["mission"])


class DownloadTracker(StreamingJob):
    """Tracks each object's latest label and key measurements from a stream of download lines.

    All lines of a file must arrive in the same batch. Previously processed files are skipped.
    """

    COLUMNS = (
        *OBJECT_KEY,
        "label",
        "period_d",
        "depth_ppm",
        "prad_re",
        "epoch_bjd",
        "file_id",
        "exported_at",
    )

    def __init__(
        self, spark: SparkSession, folder: str, column_map: ColumnMap, terms: LabelTerms
    ) -> None:
        super().__init__(spark, folder)
        self._column_map, self._terms = column_map, terms
        self._objects = KeyedTable(spark, f"{folder}/objects", self._latest)
        self._files_seen = KeyedTable(spark, f"{folder}/files_seen", DataFrame.distinct)

    @staticmethod
    def _latest(records_df: DataFrame) -> DataFrame:
        return last_per_key(
            records_df, OBJECT_KEY, exports.FILE_ORDER, n_files="sum(n_files)"
        )

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        if batch_id < self._files_seen.next_batch():
            return
        headers_df = exports.find_headers(lines_df)
        if self._files_seen.exists():
            headers_df = headers_df.join(
                self._files_seen.read(), "file_id", "left_anti"
            )
        with (
            cached(headers_df),
            cached(
                exports.map_downloads(
                    lines_df, headers_df, self._column_map, self._terms
                )
            ) as mapped_df,
        ):
            updates_df = exports.first_record_per_file_object(mapped_df).selectExpr(
                *self.COLUMNS, "1L AS n_files"
            )
            quarantine_path = f"{self.folder}/quarantine/batch={batch_id}"
            writes = [
                partial(self._objects.upsert, updates_df, batch_id),
                partial(
                    write_table, exports.malformed_lines(mapped_df), quarantine_path
                ),
            ]
            run_concurrently(lines_df.sparkSession, writes)
            # Mark files as seen last, so that an interrupted batch reprocesses them on retry.
            self._files_seen.upsert(headers_df.select("file_id"), batch_id)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self._objects.read().select(*self.COLUMNS, "n_files")
