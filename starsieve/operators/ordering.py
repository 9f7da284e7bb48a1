"""Running totals and previous-row lookups over groups too large for one task.

A plain window sends a whole group to one task. Here the sort order is first split into contiguous
range buckets, numbered in ``BUCKET_COLUMN``. Each bucket is aggregated, and a window over those
aggregates gives every bucket one extra *carry* row that summarises all preceding buckets. The main
window then runs per bucket and produces the same result as the plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, spark_partition_id, struct

from starsieve.workspace import materialize, get_shuffle_partitions

BUCKET_COLUMN = "_slab"
_CARRY_COLUMN = "_carry"
_BUCKETS_PER_PARTITION = 4
_MAX_BUCKETS = 20_000
_BOUNDARY_SAMPLE_FRACTION = 0.03


def bucket_count(df: DataFrame) -> int:
    return min(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_BUCKETS
    )


def make_value_bucketizer(
    df: DataFrame, keys: Sequence[str], column: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that buckets large groups by a numeric column, leaving small ones unsplit.

    As in Spark's range partitioning, the boundaries are estimated from a sample. They only affect
    load balancing: every row gets a bucket, and results do not depend on the boundaries.
    """
    # Imported here because Python workers load this module too, and MLlib takes seconds to import.
    from pyspark.ml.feature import Bucketizer

    n_buckets = bucket_count(df)
    group_hash = f"hash({', '.join(['0', *keys])})"
    probabilities = [step / n_buckets for step in range(1, n_buckets)]
    boundaries, hash_quantiles = (
        df.selectExpr(column, f"{group_hash} AS _group")
        .sample(_BOUNDARY_SAMPLE_FRACTION, seed=0)
        .approxQuantile([column, "_group"], probabilities, 0.5 / n_buckets)
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted({0.0, *boundaries}), math.inf],
        inputCol=column,
        outputCol=BUCKET_COLUMN,
    )
    # Any group larger than two buckets will appear among the quantiles of the group hashes.
    may_be_large = f"{group_hash} IN ({', '.join(str(int(value)) for value in {0, *hash_quantiles})})"
    bucket_id = expr(f"IF({may_be_large}, int({BUCKET_COLUMN}), 0)")
    return lambda input_df: bucketizer.transform(input_df).withColumn(
        BUCKET_COLUMN, bucket_id
    )


def with_range_buckets(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Bucket rows by any sort order and materialize them, as range bounds differ between runs."""
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(
            BUCKET_COLUMN, spark_partition_id()
        )
    )


def _over_clause(
    partition_cols: Sequence[str], order_cols: Sequence[str] = (), frame: str = ""
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    order_by = f"ORDER BY {', '.join(order_cols)}" if order_cols else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add the inclusive running sum ``<col>_upto`` and group sum ``<col>_total`` for ``sum_cols``.

    ``df`` must have a ``BUCKET_COLUMN`` that is non-decreasing in ``order_cols`` within each group.
    """
    direction = "DESC" if descending else "ASC"
    frame = "ROWS UNBOUNDED PRECEDING"
    across_buckets = _over_clause(keys, [f"{BUCKET_COLUMN} {direction}"], frame)
    within_bucket = _over_clause(
        [*keys, BUCKET_COLUMN],
        [
            f"{_CARRY_COLUMN} NULLS LAST",
            *(f"{name} {direction}" for name in order_cols),
        ],
        frame,
    )
    carry_rows = (
        df.groupBy(*keys, BUCKET_COLUMN)
        .agg(*(expr(f"sum({name}) AS {name}_slab") for name in sum_cols))
        .selectExpr(
            *keys,
            BUCKET_COLUMN,
            f"true AS {_CARRY_COLUMN}",
            *(
                f"sum({name}_slab) {across_buckets} - {name}_slab AS {name}"
                for name in sum_cols
            ),
            *(
                f"sum({name}_slab) {_over_clause(keys)} AS {name}_all"
                for name in sum_cols
            ),
        )
    )
    return (
        df.unionByName(carry_rows, allowMissingColumns=True)
        .selectExpr(
            "*",
            *(f"sum({name}) {within_bucket} AS {name}_upto" for name in sum_cols),
            *(f"max({name}_all) {within_bucket} AS {name}_total" for name in sum_cols),
        )
        .filter(f"{_CARRY_COLUMN} IS NULL")
        .drop(_CARRY_COLUMN, *(f"{name}_all" for name in sum_cols))
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group and the ``group_size`` to a bucketed DataFrame."""
    counted = running_totals(
        df.withColumn("_one", expr("1L")), keys, order_cols, ["_one"]
    )
    return counted.drop("_one").withColumnsRenamed(
        {"_one_upto": "rank", "_one_total": "group_size"}
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``columns``, null on a group's first row.

    ``df`` must have a ``BUCKET_COLUMN`` that is non-decreasing in ``order_cols`` within each group.
    """
    packed = df.withColumn("_packed", struct(*columns))
    carry_rows = (
        packed.groupBy(*keys, BUCKET_COLUMN)
        .agg(max_by("_packed", struct(*order_cols)).alias("_last"))
        .selectExpr(
            *keys,
            BUCKET_COLUMN,
            f"true AS {_CARRY_COLUMN}",
            f"lag(_last) {_over_clause(keys, [BUCKET_COLUMN])} AS _packed",
        )
    )
    within_bucket = _over_clause(
        [*keys, BUCKET_COLUMN], [f"{_CARRY_COLUMN} NULLS LAST", *order_cols]
    )
    return (
        packed.unionByName(carry_rows, allowMissingColumns=True)
        .selectExpr("*", f"lag(_packed) {within_bucket} AS previous")
        .filter(f"{_CARRY_COLUMN} IS NULL")
        .drop(_CARRY_COLUMN, "_packed")
    )


def cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    conditions: Mapping[str, str],
    descending: bool = False,
) -> DataFrame:
    """Count the rows that match each named condition, per group and distinct value.

    Each condition adds ``<name>`` (the count at that value), ``<name>_upto`` and ``<name>_total``.
    Equal values are aggregated before the shuffle, so ties shrink the data instead of causing skew.
    """
    counts = df.groupBy(*keys, value_col).agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )
    bucketed = counts.transform(make_value_bucketizer(df, keys, value_col))
    return running_totals(
        bucketed, keys, [value_col], list(conditions), descending
    ).drop(BUCKET_COLUMN)
