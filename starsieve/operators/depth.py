"""Detect whether transit depths are fractions, percent or parts per million."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from starsieve.functions.numbers import finite_or_null, midpoint


@dataclass(frozen=True)
class DepthUnit:
    name: str
    highest_maximum: float
    highest_median: float
    factor: float
    note: str


# Units other than ppm, in order of precedence.
SCALED_UNITS = (
    DepthUnit("fraction", 1.0, 0.2, 1_000_000.0, "fraction → ppm (×1,000,000)"),
    DepthUnit("percent", 100.0, 10.0, 10_000.0, "percent → ppm (×10,000)"),
)
PPM_NOTE = "depth already in ppm"


def _evidence() -> dict[str, tuple[str, str]]:
    """Map each depth statistic to its aggregate function and per-row SQL expression."""
    aggregates = {
        "n_finite": ("sum", "int(depth IS NOT NULL)"),
        "max_depth": ("max", "depth"),
    }
    for unit in SCALED_UNITS:
        within_limit = f"depth <= {unit.highest_median}D"
        aggregates[f"{unit.name}_low"] = ("sum", f"IF({within_limit}, 1, 0)")
        aggregates[f"{unit.name}_last_low"] = (
            "max",
            f"IF({within_limit}, depth, NULL)",
        )
        aggregates[f"{unit.name}_first_high"] = (
            "min",
            f"IF({within_limit}, NULL, depth)",
        )
    return aggregates


def compute_depth_stats(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate each group's unconverted ``depth_ppm`` into the statistics used to infer its unit.

    The count of depths within a limit and the nearest depth on each side of it determine exactly
    whether the median exceeds that limit. This avoids a sort and keeps the statistics mergeable.
    ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    depths = df.selectExpr("*", f"{finite_or_null('depth_ppm')} AS depth")
    return depths.groupBy(*keys).agg(
        *(
            F.expr(f"{agg_fn}({expr}) AS {name}")
            for name, (agg_fn, expr) in _evidence().items()
        ),
        *extra_aggs,
    )


def merge_depth_stats(partial_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial depth statistics into one row per group."""
    return partial_stats.groupBy(*keys).agg(
        *(
            F.expr(f"{agg_fn}({name}) AS {name}")
            for name, (agg_fn, _) in _evidence().items()
        )
    )


def _infer_unit(median_within_limit_sql: Callable[[DepthUnit], str]) -> Column:
    branches = " ".join(
        f"WHEN max_depth <= {unit.highest_maximum}D AND ({median_within_limit_sql(unit)}) THEN '{unit.name}'"
        for unit in SCALED_UNITS
    )
    return F.expr(f"CASE {branches} WHEN max_depth IS NOT NULL THEN 'ppm' END")


def infer_unit_from_stats() -> Column:
    """Infer the unit from a ``compute_depth_stats`` row; null if there are no finite depths."""

    def median_within_limit_sql(unit: DepthUnit) -> str:
        boundary_midpoint = midpoint(f"{unit.name}_last_low", f"{unit.name}_first_high")
        return (
            f"2 * {unit.name}_low > n_finite "
            f"OR 2 * {unit.name}_low = n_finite AND {boundary_midpoint} <= {unit.highest_median}D"
        )

    return _infer_unit(median_within_limit_sql)


def infer_unit_from_median() -> Column:
    """Infer the unit from ``max_depth`` and ``median_depth``; null if they are null."""
    return _infer_unit(lambda unit: f"median_depth <= {unit.highest_median}D")


def factor_to_ppm(unit: Column) -> Column:
    return coalesce(*(when(unit == u.name, u.factor) for u in SCALED_UNITS), lit(1.0))


def conversion_note(unit: Column) -> Column:
    return coalesce(
        *(when(unit == u.name, u.note) for u in SCALED_UNITS), lit(PPM_NOTE)
    )


def convert_depths(
    df: DataFrame, units: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Convert ``depth_ppm`` to ppm using the ``unit`` looked up in ``units`` by ``join_keys``."""
    converted_df = df.join(units, list(join_keys), "left").withColumn(
        "depth_ppm", col("depth_ppm") * factor_to_ppm(col("unit"))
    )
    return converted_df.selectExpr(*df.columns)
