"""Backfills of the streaming jobs from the stored tables.

Each reads its table as a file stream in several micro-batches, and writes its checkpoint and
result to its output folder, from which a live stream can resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsieve.operators.unify import select_mapped_columns, map_catalogs
from starsieve.plans.catalogs import read_catalog_inputs
from starsieve.sources.model_table import read_models, read_served_names
from starsieve.sources.settings import read_column_map, read_label_terms
from starsieve.sources.tables import CATALOG_TABLES, read_table
from starsieve.streaming.backfill import backfill
from starsieve.streaming.job import StreamingJob
from starsieve.streaming.monitors import (
    FormEntryMonitor,
    RequestTrafficMonitor,
    RunMetricsMonitor,
)
from starsieve.streaming.responder import Responder
from starsieve.streaming.unification import CatalogUnifier, DownloadTracker
from starsieve.workspace import resolve_output_folder

# Salt the key with the file row index so that duplicate requests do not skew a single batch.
_DELIVERY_KEY = ("request_id", "_metadata.row_index")


def _backfill_from_table(
    job: StreamingJob,
    data_dir: str,
    table: str,
    *deal_by: str,
    keep_together: bool = False,
) -> DataFrame:
    tables = {table: read_table(job.spark, data_dir, table)}
    return backfill(job, data_dir, tables, deal_by, keep_together)


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming requests, responding exactly once across duplicate deliveries and restarts."""
    folder = resolve_output_folder(spark, output_dir, "stream_score_requests")
    job = Responder(spark, folder, read_models(spark, data_dir).served())
    return _backfill_from_table(job, data_dir, "score_requests", *_DELIVERY_KEY)


def stream_request_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the service's deliveries, requests, rejections and records per hour."""
    folder = resolve_output_folder(spark, output_dir, "stream_request_traffic")
    job = RequestTrafficMonitor(spark, folder, read_served_names(spark, data_dir))
    return _backfill_from_table(job, data_dir, "score_requests", *_DELIVERY_KEY)


def stream_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each run's confusion matrix counts and rates as its predictions arrive."""
    job = RunMetricsMonitor(
        spark, resolve_output_folder(spark, output_dir, "stream_run_metrics")
    )
    return _backfill_from_table(
        job, data_dir, "past_predictions", "study_id", "model_name", "object_no"
    )


def stream_form_gate_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score form entries as they arrive, and count their outcomes per day."""
    folder = resolve_output_folder(spark, output_dir, "stream_form_gate_counts")
    job = FormEntryMonitor(spark, folder, read_models(spark, data_dir).served())
    return _backfill_from_table(job, data_dir, "form_entries", "entry_id")


def stream_export_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming downloads and upsert each object's latest disposition and measurements."""
    folder = resolve_output_folder(spark, output_dir, "stream_export_upserts")
    settings = read_column_map(spark, data_dir), read_label_terms(spark, data_dir)
    job = DownloadTracker(spark, folder, *settings)
    # A download must arrive in one batch, even if its lines span several of the table's files.
    return _backfill_from_table(
        job, data_dir, "export_lines", "file_id", keep_together=True
    )


def stream_unify_catalogs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the unified table from catalog streams; the final result matches the batch job's."""
    job = CatalogUnifier(
        spark, resolve_output_folder(spark, output_dir, "stream_unify_catalogs")
    )
    catalogs, column_map, label_terms = read_catalog_inputs(spark, data_dir)

    def combine_streams(streams: dict[str, DataFrame]) -> DataFrame:
        by_mission = {
            mission: streams[table] for mission, table in CATALOG_TABLES.items()
        }
        return map_catalogs(by_mission, column_map, label_terms)

    # Stream only the mapped columns, which make up a fifth of the catalogs.
    pruned_catalogs = {
        CATALOG_TABLES[mission]: select_mapped_columns(catalog, mission, column_map)
        for mission, catalog in catalogs.items()
    }
    return backfill(job, data_dir, pruned_catalogs, ["row_no"], combine=combine_streams)
