"""Parse web form entries into numbers and validate them against their declared ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from starsieve.functions.numbers import (
    double_literal,
    disable_codegen,
    parse_leading_number,
)
from starsieve.functions.verdicts import DEFAULT_THRESHOLD
from starsieve.schema import DEFAULT_MODEL, FEATURES
from starsieve.sources.settings import FeatureSpec


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse each feature's leading number, falling back to 0, and apply the form's defaults.

    ``n_zeroed`` counts the fields that could not be parsed, and ``raw`` keeps the original text.
    """
    first_feature, *other_features = FEATURES
    parsed_df = entries.selectExpr(
        "entry_id",
        "submitted_at",
        f"coalesce(model_name, '{DEFAULT_MODEL}') AS model_name",
        f"coalesce(threshold, {DEFAULT_THRESHOLD}) AS threshold",
        f"struct({', '.join(FEATURES)}) AS raw",
        f"{disable_codegen(parse_leading_number(first_feature))} AS {first_feature}",
        *(f"{parse_leading_number(name)} AS {name}" for name in other_features),
    )
    return parsed_df.selectExpr(
        f"* EXCEPT ({', '.join(FEATURES)})",
        " + ".join(f"int({name} IS NULL)" for name in FEATURES) + " AS n_zeroed",
        # Adding zero normalises an input of "-0" to 0.
        *(f"coalesce({name}, 0D) + 0D AS {name}" for name in FEATURES),
    )


def _below_min_sql(spec: FeatureSpec) -> str:
    return f"({spec.name} < {double_literal(spec.form_min)})"


def _above_max_sql(spec: FeatureSpec) -> str:
    return f"({spec.name} > {double_literal(spec.form_max)})"


def check_ranges(parsed_df: DataFrame, specs: Sequence[FeatureSpec]) -> DataFrame:
    """Add ``n_below``, ``n_above``, ``violations`` (out-of-range features) and a ``clean`` flag."""
    violations_sql = ", ".join(
        f"IF({_below_min_sql(spec)} OR {_above_max_sql(spec)}, '{spec.name}', NULL)"
        for spec in specs
    )
    return parsed_df.selectExpr(
        "*",
        " + ".join(f"IF({_below_min_sql(spec)}, 1, 0)" for spec in specs)
        + " AS n_below",
        " + ".join(f"IF({_above_max_sql(spec)}, 1, 0)" for spec in specs)
        + " AS n_above",
        f"concat_ws(',', {violations_sql}) AS violations",
    ).selectExpr("*", "n_below + n_above = 0 AS clean")


def violation_counts(parsed_df: DataFrame, specs: Sequence[FeatureSpec]) -> DataFrame:
    """Count the entries below and above each feature's declared range."""
    counts_sql = ", ".join(
        f"struct('{spec.name}' AS feature, count_if({_below_min_sql(spec)}) AS n_below, "
        f"count_if({_above_max_sql(spec)}) AS n_above)"
        for spec in specs
    )
    return parsed_df.agg(expr(f"array({counts_sql}) AS counts")).select(
        inline("counts")
    )
