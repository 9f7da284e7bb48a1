"""Schemas and readers for the input tables, each a ``<table>.parquet`` file or directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsieve.schema import FEATURES
from starsieve.workspace import run_concurrently

CATALOG_TABLES = {
    "KEPLER": "kepler_catalog",
    "K2": "k2_catalog",
    "TESS": "tess_catalog",
}


def _build_feature_ddl(data_type: str) -> str:
    return ", ".join(f"{feature} {data_type}" for feature in FEATURES)


# Catalog schemas are inferred instead, because it matters which source columns are present.
SCHEMAS = {
    "export_lines": (
        "file_id bigint, line_no bigint, mission string, exported_at timestamp, line string"
    ),
    "training_rows": (
        f"row_id bigint, mission string, object_id string, label string, {_build_feature_ddl('double')}"
    ),
    "past_predictions": (
        "study_id bigint, model_name string, object_no bigint, mission string, fold int, "
        "label int, predicted int, score double"
    ),
    "score_requests": "request_id bigint, received_at timestamp, endpoint string, body string",
    "form_entries": (
        "entry_id bigint, submitted_at timestamp, model_name string, threshold int, "
        + _build_feature_ddl("string")
    ),
    "column_map": "mission string, target string, priority int, source_column string",
    "label_terms": "mission string, term string, label int",
    "feature_specs": (
        "target string, ordinal int, kind string, unit string, meaning string, reason string, "
        "required boolean, form_min double, form_max double, rule_low double, rule_high double, "
        "rule_points int"
    ),
    "saved_models": (
        "model_name string, served boolean, saved_at timestamp, n_rows bigint, combine string, "
        "intercept double, features array<struct<name: string, fill: double, importance: double>>, "
        "trees array<array<struct<"
        "feature: string, threshold: double, low: int, high: int, value: double>>>, "
        "bases array<struct<model_name: string, weight: double>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_catalogs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read each mission's raw catalog: ``row_no`` plus the source columns as strings."""
    readers = [
        partial(read_table, spark, data_dir, name) for name in CATALOG_TABLES.values()
    ]
    return dict(zip(CATALOG_TABLES, run_concurrently(spark, readers), strict=True))
