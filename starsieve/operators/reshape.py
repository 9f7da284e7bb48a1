"""Reshaping helpers: unpivot from wide to long format, and deduplicate by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsieve.functions.numbers import is_finite
from starsieve.functions.text import quoted


def melt(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``value_cols`` into rows of ``id_cols``, a 0-based ``column_no`` and ``value``.

    Columns are identified by index instead of by name to keep shuffled rows narrow.
    """
    values_sql = ", ".join(map(quoted, value_cols))
    return df.selectExpr(
        *id_cols, f"posexplode(array({values_sql})) AS (column_no, value)"
    )


def finite_cells(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    return melt(df, id_cols, value_cols).filter(is_finite("value"))


def _deduplicate_by_key(
    df: DataFrame,
    agg_func: str,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: dict[str, str],
) -> DataFrame:
    payload = ", ".join(
        quoted(name) for name in df.columns if name not in (*keys, *aggregates)
    )
    return (
        df.groupBy(*keys)
        .agg(
            expr(
                f"{agg_func}(struct({payload}), struct({', '.join(order_cols)})) AS _row"
            ),
            *(expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()),
        )
        .selectExpr(*keys, "_row.*", *aggregates)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the first row per key, with optional SQL aggregates over all of the key's rows.

    This is an aggregation, so hot keys are reduced before the shuffle.
    """
    return _deduplicate_by_key(df, "min_by", keys, order_cols, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the last row per key, with optional SQL aggregates as in ``first_per_key``."""
    return _deduplicate_by_key(df, "max_by", keys, order_cols, aggregates)
