"""Jobs that audit catalog unification for data loss and label leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsieve.operators import audits
from starsieve.plans.catalogs import load_mapped_catalogs, read_catalog_inputs
from starsieve.schema import MISSIONS
from starsieve.sources.settings import read_column_map
from starsieve.sources.sinks import write_table
from starsieve.sources.tables import read_catalogs
from starsieve.workspace import materialize, resolve_output_folder


def numeric_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, finite, infinite and non-numeric values in each numeric source column."""
    return audits.audit_numeric_coercion(
        read_catalogs(spark, data_dir), read_column_map(spark, data_dir)
    )


def disposition_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each catalog's disposition terms and labels. Unmapped terms cause dropped rows."""
    return audits.audit_verdict_terms(*read_catalog_inputs(spark, data_dir))


def duplicate_object_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the dispositions and measurements lost by deduplicating to each object's first row.

    Writes ``dropped_rows.parquet``, which maps each dropped duplicate to the retained row.
    """
    folder = resolve_output_folder(spark, output_dir, "duplicate_object_audit")
    labelled_df = materialize(
        audits.project_labelled_rows(load_mapped_catalogs(spark, data_dir))
    )
    write_table(
        audits.find_dropped_duplicates(labelled_df), f"{folder}/dropped_rows.parquet"
    )
    return audits.audit_duplicate_objects(labelled_df)


def unify_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows by unification outcome: unlabelled, duplicate or retained."""
    return audits.row_funnel(load_mapped_catalogs(spark, data_dir), MISSIONS)


def sparse_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw column's missing rate and flag sparse or constant columns."""
    return audits.column_sparsity(read_catalogs(spark, data_dir))


def label_leakage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw columns whose name or correlation with the label indicates label leakage."""
    return audits.audit_label_leakage(*read_catalog_inputs(spark, data_dir))


def approx_distinct_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each candidate ID column without shuffling the IDs."""
    return audits.count_distinct_ids(
        read_catalogs(spark, data_dir), read_column_map(spark, data_dir)
    )
