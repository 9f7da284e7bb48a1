"""Read CSV tables for training and scoring, and manage their scaling metadata."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from starsieve.functions.column_kinds import refuse_verdict_columns
from starsieve.sources import files
from starsieve.sources.csv_records import has_multi_line_cells, read_records
from starsieve.sources.sinks import CSV_OPTIONS
from starsieve.sources.tables import SCHEMAS
from starsieve.workspace import materialize

# Sidecar file in a standardised table's directory. The leading underscore makes Spark skip it.
_SCALING_FILE = "_scaling.json"

_READ_OPTIONS = {**CSV_OPTIONS, "positiveInf": "inf", "negativeInf": "-inf"}


def _parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse complete CSV records into rows with IDs. All files must have the same header."""
    options = {
        name: str(value) for name, value in _READ_OPTIONS.items() if name != "header"
    }
    header_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    headers_df = records_df.filter("is_header").select(
        from_csv("record", header_schema.toDDL(), options)
    )
    if len(headers_df.distinct().take(2)) > 1:
        raise ValueError("the CSV files differ in their headers")
    parsed_row = from_csv("record", schema.toDDL(), options).alias("row")
    id_exprs = [] if "row_id" in schema.names else ["record_id AS row_id"]
    return (
        records_df.filter("NOT is_header")
        .select(parsed_row, "record_id")
        .selectExpr("row.*", *id_exprs)
    )


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of a CSV file or directory, generating ``row_id`` if it is missing.

    Columns in the ``training_rows`` schema use their declared types, and invalid numbers become
    null. All other columns are strings. Large files are split across tasks even if they contain
    multiline fields.
    """
    training_schema = StructType.fromDDL(SCHEMAS["training_rows"])
    header_schema = spark.read.options(**_READ_OPTIONS, multiLine=True).csv(path).schema
    schema = StructType(
        [
            training_schema[f.name] if f.name in training_schema.names else f
            for f in header_schema
        ]
    )
    if has_multi_line_cells(spark, path):
        return materialize(_parse_records(read_records(spark, path), schema))
    df = (
        spark.read.options(**_READ_OPTIONS, enforceSchema=False)
        .schema(schema)
        .csv(path)
    )
    if "row_id" in header_schema.names:
        return df
    return materialize(df.withColumn("row_id", monotonically_increasing_id()))


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV table into the ``training_rows`` schema, filling missing columns with null."""
    df = read_csv_table(spark, path)
    refuse_verdict_columns(df.columns)
    return df.to(StructType.fromDDL(SCHEMAS["training_rows"]))


def write_scaling(spark: SparkSession, path: str, scaling: Mapping) -> None:
    """Write feature scaling parameters to a sidecar file in the CSV directory."""
    files.write_json(spark, f"{path}/{_SCALING_FILE}", scaling)


def read_scaling(spark: SparkSession, path: str) -> dict:
    """Return the scaling parameters for a CSV directory or part file, or ``{}`` if unscaled."""
    parent_dir, _, basename = path.rstrip("/").rpartition("/")
    scaling_path = (
        f"{parent_dir if basename.startswith('part-') else path}/{_SCALING_FILE}"
    )
    return (
        files.read_json(spark, scaling_path)
        if files.exists(spark, scaling_path)
        else {}
    )
