"""Profiling statistics for a unified table, as rows of ``section``, ``item`` and ``value``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import NumericType

from starsieve.operators.correlation import IS_HIGHLY_CORRELATED, correlation_matrix
from starsieve.workspace import repartition_if_small

TOP_MISSING = 20
TOP_CORRELATED = 30


def _profile_counts(unified_df: DataFrame) -> DataFrame:
    stack_expr = "stack(3, 'mission', mission, 'class', string(label), 'balance', mission || '/' || label)"
    return (
        unified_df.groupBy("mission", "label")
        .count()
        .selectExpr(f"{stack_expr} AS (section, item)", "count")
        .groupBy("section", "item")
        .agg(expr("double(sum(count)) AS value"))
    )


def _profile_missing_rates(unified_df: DataFrame) -> DataFrame:
    null_rates_sql = ", ".join(
        f"'{name}', avg(int({name} IS NULL))" for name in unified_df.columns
    )
    return (
        unified_df.agg(expr(f"map({null_rates_sql}) AS shares"))
        .selectExpr("'missing' AS section", "explode(shares) AS (item, value)")
        .orderBy(desc("value"), "item")
        .limit(TOP_MISSING)
    )


def _profile_correlations(unified_df: DataFrame) -> DataFrame:
    numeric_columns = [
        field.name
        for field in unified_df.schema
        if isinstance(field.dataType, NumericType)
    ]
    pair_expr = (
        "struct(-abs(correlation) AS weakness, column_a || '/' || column_b AS item)"
    )
    top_pairs_expr = (
        f"transform(slice(pairs, 1, {TOP_CORRELATED}), "
        "pair -> struct('correlated' AS section, pair.item AS item, -pair.weakness AS value))"
    )
    total_expr = "struct('correlated_total' AS section, 'all' AS item, double(size(pairs)) AS value)"
    return (
        correlation_matrix(repartition_if_small(unified_df), numeric_columns)
        .filter(IS_HIGHLY_CORRELATED)
        .agg(expr(f"sort_array(collect_list({pair_expr})) AS pairs"))
        .selectExpr(f"inline(array_append({top_pairs_expr}, {total_expr}))")
    )


def _profile_column_usage(columns_df: DataFrame, lineage_df: DataFrame) -> DataFrame:
    counts_df = (
        columns_df.unionByName(lineage_df, allowMissingColumns=True)
        .groupBy("mission")
        .agg(expr("""
            map(
                'used', size(collect_set(IF(role = 'used', column_name, NULL))),
                'label_only', count_if(role = 'label'),
                'aliases', count_if(role = 'alias'),
                'total', count_if(role IS NULL)
            ) AS counts
            """))
    )
    return counts_df.selectExpr("mission", "explode(counts) AS (kind, n)").selectExpr(
        "'usage' AS section", "mission || '/' || kind AS item", "double(n) AS value"
    )


def profile_catalogs(
    unified_df: DataFrame, columns_df: DataFrame, lineage_df: DataFrame
) -> DataFrame:
    """Profile row counts, the highest null rates, highly correlated pairs and source column usage.

    ``unified_df`` is scanned three times, so it should be materialized. ``columns_df`` and
    ``lineage_df`` come from ``lineage.catalog_columns`` and ``lineage.trace_lineage``.
    """
    sections = [
        _profile_counts(unified_df),
        _profile_missing_rates(unified_df),
        _profile_correlations(unified_df),
        _profile_column_usage(columns_df, lineage_df),
    ]
    return reduce(DataFrame.unionByName, sections)
