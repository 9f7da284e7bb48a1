"""Exact medians and equal-frequency cut points, without moving a whole group to one partition."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from starsieve.functions.numbers import midpoint
from starsieve.operators.ordering import (
    BUCKET_COLUMN,
    cumulative_counts,
    make_value_bucketizer,
)

_IS_MEDIAN_VALUE = "2 * upto >= total AND 2 * (upto - n) <= total"
IS_MEDIAN_OR_EXTREME = f"upto IN (n, total) OR {_IS_MEDIAN_VALUE}"
LOWER_MEDIAN = f"min(value) FILTER (WHERE {_IS_MEDIAN_VALUE})"
UPPER_MEDIAN = f"max(value) FILTER (WHERE {_IS_MEDIAN_VALUE})"


def _alias_subsets(subsets: Sequence[str]) -> dict[str, str]:
    return {f"n{index}": condition for index, condition in enumerate(subsets)}


def _unpivot_subsets_sql(names: Collection[str], **templates: str) -> str:
    """Build SQL that unpivots each subset's columns into a row with its ``subset`` index."""
    rows = (
        ", ".join(
            [str(index), *(template.format(name) for template in templates.values())]
        )
        for index, name in enumerate(names)
    )
    return f"stack({len(names)}, {', '.join(rows)}) AS (subset, {', '.join(templates)})"


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], subsets: Sequence[str] = ("true",)
) -> DataFrame:
    """Rank the distinct values of the ``value`` column within each group and subset of rows.

    ``subsets`` are SQL conditions that may overlap, such as cross-validation training sets; they
    all share one sort. Each output row has ``subset`` (the condition's index), ``value``, its
    count ``n``, the inclusive cumulative count ``upto``, and the ``total``.
    """
    conditions = _alias_subsets(subsets)
    counts = cumulative_counts(df, keys, "value", conditions)
    unpivot_sql = _unpivot_subsets_sql(
        conditions, n="{0}", upto="{0}_upto", total="{0}_total"
    )
    return counts.selectExpr(*keys, "value", unpivot_sql).filter("n > 0")


def column_medians(melted: DataFrame, subsets: Sequence[str] = ("true",)) -> DataFrame:
    """Compute the ``median`` per ``column_no`` and ``subset`` of melted data without a full sort.

    A first pass counts the values per bucket to find the buckets that contain a median rank. Only
    the values in those buckets are shuffled and ranked.
    """
    conditions = _alias_subsets(subsets)
    bucketed = melted.transform(make_value_bucketizer(melted, ["column_no"], "value"))
    count_exprs = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    bucket_key = ["column_no", BUCKET_COLUMN]
    partition_by = "PARTITION BY column_no, subset"
    median_buckets = (
        bucketed.groupBy(bucket_key)
        .agg(*count_exprs)
        .selectExpr(*bucket_key, _unpivot_subsets_sql(conditions, n="{0}"))
        .selectExpr(
            "*",
            f"sum(n) OVER ({partition_by} ORDER BY {BUCKET_COLUMN}) AS upto",
            f"sum(n) OVER ({partition_by}) AS total",
        )
        .filter(f"n > 0 AND {_IS_MEDIAN_VALUE}")
        .selectExpr(*bucket_key, "subset", "upto - n AS before", "total")
    )
    subset_cases = " ".join(
        f"WHEN {index} THEN {condition}" for index, condition in enumerate(subsets)
    )
    # There are at most two median buckets per column and subset, so they are safe to broadcast.
    return (
        bucketed.join(broadcast(median_buckets), bucket_key)
        .filter(f"CASE subset {subset_cases} END")
        .groupBy("column_no", "subset", "before", "total", "value")
        .agg(expr("count(*) AS n"))
        .selectExpr(
            "*",
            f"min(before) OVER ({partition_by}) + sum(n) OVER ({partition_by} ORDER BY value) AS upto",
        )
        .groupBy("column_no", "subset")
        .agg(median().alias("median"))
    )


def median() -> Column:
    """Aggregate ``rank_distinct_values`` rows into the mean of the lower and upper medians."""
    return expr(midpoint(LOWER_MEDIAN, UPPER_MEDIAN))


def quantile_cut_conditions(n_bins: int) -> tuple[str, str]:
    """Build SQL predicates on ``rank_distinct_values`` rows for equal-frequency binning.

    The first matches values with a cut point just below them, the second just above. A cut point
    inside a run of ties moves to the nearer end of the run, so there are fewer than ``n_bins``.
    """

    def bin_index_sql(doubled_rank: str) -> str:
        return f"(({doubled_rank}) * {n_bins}) DIV (2 * total)"

    start = bin_index_sql("2 * (upto - n)")
    middle = bin_index_sql("2 * upto - n")
    end = bin_index_sql("2 * upto")
    return f"upto > n AND {start} < {middle}", f"upto < total AND {middle} < {end}"
