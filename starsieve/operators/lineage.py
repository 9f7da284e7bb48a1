"""Column-level lineage from source columns to the unified schema, including unmapped columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from starsieve.functions.column_kinds import column_kind, names_a_verdict
from starsieve.functions.text import concat_sorted_names
from starsieve.operators.unify import Catalogs
from starsieve.workspace import create_local_df


def source_column_names(catalog: DataFrame) -> list[str]:
    return [name for name in catalog.columns if name != "row_no"]


def catalog_columns(catalogs: Catalogs) -> DataFrame:
    """Return ``mission``, ``column_no`` and ``column_name`` for each catalog's source columns."""
    spark = next(iter(catalogs.values())).sparkSession
    rows = [
        (mission, column_no, name)
        for mission, catalog in catalogs.items()
        for column_no, name in enumerate(source_column_names(catalog))
    ]
    return create_local_df(
        spark, rows, "mission string, column_no int, column_name string"
    )


def trace_lineage(
    columns: DataFrame, column_map: DataFrame, source_key: str
) -> DataFrame:
    """Return one row per source, mapped column and ``target``, with the column's ``role``.

    ``columns`` has a ``mission`` and ``column_name`` for each column of each source, identified by
    ``source_key``. The role is ``label`` for any column mapped to the label, ``used`` for the
    highest-priority candidate, and ``alias`` otherwise.
    """
    candidates = (
        column_map.withColumnRenamed("source_column", "column_name")
        .groupBy("mission", "target", "column_name")
        .agg(F.min("priority").alias("priority"))
    )
    top_priority = F.min("priority").over(Window.partitionBy(source_key, "target"))
    role = when(col("target") == "label", "label").when(
        col("priority") == top_priority, "used"
    )
    return columns.join(candidates, ["mission", "column_name"]).select(
        source_key, "column_name", "target", role.otherwise("alias").alias("role")
    )


def column_roles(
    columns: DataFrame, column_map: DataFrame, source_key: str
) -> DataFrame:
    """Add each column's ``role``, mapped ``targets``, ``category`` and ``leak_risk``."""
    mapped_roles = (
        trace_lineage(columns, column_map, source_key)
        .groupBy(source_key, "column_name")
        .agg(
            expr(
                "CASE WHEN bool_or(role = 'label') THEN 'label' "
                "WHEN bool_or(role = 'used') THEN 'used' ELSE 'alias' END AS role"
            ),
            concat_sorted_names(expr("IF(role = 'used', target, NULL)")).alias(
                "targets"
            ),
        )
    )
    return columns.join(mapped_roles, [source_key, "column_name"], "left").withColumns(
        {
            "role": expr("coalesce(role, 'dropped')"),
            "targets": expr("IF(role = 'used', targets, NULL)"),
            "category": when(isnull("role"), column_kind("column_name")),
            "leak_risk": names_a_verdict("column_name"),
        }
    )


def target_sources(lineage_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``source_column``, ``aliases`` and ``label_sources`` per source and target."""
    return lineage_df.groupBy(*keys, "target").agg(
        expr("max(IF(role = 'used', column_name, NULL)) AS source_column"),
        concat_sorted_names(expr("IF(role = 'alias', column_name, NULL)")).alias(
            "aliases"
        ),
        concat_sorted_names(expr("IF(role = 'label', column_name, NULL)")).alias(
            "label_sources"
        ),
    )


def dropped_columns(columns: DataFrame, column_map: DataFrame) -> DataFrame:
    """Return the unmapped columns, each with its ``category`` and ``category_size``."""
    mapped_columns = column_map.selectExpr("mission", "source_column AS column_name")
    return (
        columns.join(mapped_columns, ["mission", "column_name"], "left_anti")
        .select("mission", "column_name", column_kind("column_name").alias("category"))
        .selectExpr(
            "*", "int(count(*) OVER (PARTITION BY mission, category)) AS category_size"
        )
    )
