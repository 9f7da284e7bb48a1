"""Pearson correlation over pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starsieve.functions.numbers import is_finite
from starsieve.functions.text import quoted
from starsieve.operators.moments import MOMENTS_SCHEMA, pair_moments
from starsieve.workspace import (
    collect_bounded,
    create_local_df,
    materialize,
    ship_package,
)

HIGH_CORRELATION = 0.9
IS_HIGHLY_CORRELATED = f"coalesce(abs(correlation) >= {HIGH_CORRELATION}D, false)"

# Moments lose several digits of precision when values are this many standard deviations from zero.
_ILL_CONDITIONED_THRESHOLD = 1e5


def _clamp_correlation(r: str) -> str:
    return f"IF({is_finite(r)}, greatest(least({r}, 1D), -1D), NULL)"


def _compute_correlations(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    moments = pairs.groupBy(*keys).agg(
        expr("count(*) AS n_pairs"),
        expr("min(x) AS x_low"),
        expr("min(y) AS y_low"),
        # Detect constants with min and max, because rounding can give them a tiny nonzero variance.
        expr("IF(min(x) < max(x), stddev_pop(x), NULL) AS x_spread"),
        expr("IF(min(y) < max(y), stddev_pop(y), NULL) AS y_spread"),
        expr("covar_pop(x, y) AS covariance"),
    )
    r = "try_divide(covariance, x_spread * y_spread)"
    scaled_offset = (
        "try_divide(abs(x_low), x_spread) + try_divide(abs(y_low), y_spread)"
    )
    return moments.selectExpr(
        "* EXCEPT (x_spread, y_spread, covariance)",
        f"{_clamp_correlation(r)} AS correlation",
        f"coalesce({scaled_offset} > {_ILL_CONDITIONED_THRESHOLD}D, false) AS imprecise",
    )


def correlate(
    get_pairs: Callable[[Collection[tuple]], DataFrame],
    keys: Sequence[str],
    groups: Collection[tuple],
) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` for each non-empty group.

    ``get_pairs`` must return the keys, ``x`` and ``y`` for at least the requested groups.
    The correlation is null if either variable is constant. Groups with a large common offset, such
    as IDs or dates, are recomputed with the offset subtracted for numerical stability.
    """
    first_pass = materialize(_compute_correlations(get_pairs(groups), keys))
    offsets = first_pass.filter("imprecise").select(*keys, "x_low", "y_low")
    result = first_pass.filter("NOT imprecise")
    if offset_rows := collect_bounded(offsets, len(groups)).to_pylist():
        imprecise_pairs = get_pairs(
            {tuple(row[key] for key in keys) for row in offset_rows}
        )
        shifted_pairs = imprecise_pairs.join(broadcast(offsets), list(keys)).selectExpr(
            *keys, "x - x_low AS x", "y - y_low AS y"
        )
        result = result.unionByName(_compute_correlations(shifted_pairs, keys))
    return result.select(*keys, "n_pairs", "correlation")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair, using a single scan that shuffles only per-task moments."""
    ship_package(df.sparkSession)
    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS c{i}" for i, name in enumerate(columns))
    )

    def shift_sql(axis: str) -> str:
        common_anchor = f"max_by({axis}_anchor, n) OVER (PARTITION BY pair)"
        return f"{axis}_anchor - {common_anchor} + {axis}_shift AS {axis}"

    def pooled_comoment_sql(a: str, b: str) -> str:
        between_tasks = f"sum(n * {a} * {b}) - sum(n * {a}) * (sum(n * {b}) / sum(n))"
        return f"(sum({a}{b}) + ({between_tasks}))"

    r = f"try_divide({pooled_comoment_sql('x', 'y')}, spread)"
    correlations = (
        numeric_df.mapInArrow(pair_moments, MOMENTS_SCHEMA)
        .selectExpr("*", shift_sql("x"), shift_sql("y"))
        .groupBy("pair")
        .agg(
            expr("bigint(sum(n)) AS n_pairs"),
            expr(
                f"sqrt({pooled_comoment_sql('x', 'x')}) * sqrt({pooled_comoment_sql('y', 'y')}) AS spread"
            ),
            expr(
                f"IF({is_finite('spread')}, {_clamp_correlation(r)}, NULL) AS correlation"
            ),
        )
    )
    column_pairs = create_local_df(
        df.sparkSession,
        [(pair_id, *pair) for pair_id, pair in enumerate(combinations(columns, 2))],
        "pair bigint, column_a string, column_b string",
    )
    return column_pairs.join(correlations, "pair", "left").selectExpr(
        "column_a", "column_b", "coalesce(n_pairs, 0) AS n_pairs", "correlation"
    )
