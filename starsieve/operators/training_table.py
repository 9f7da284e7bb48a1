"""Label parsing, feature profiling and imputation for the training table."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, percentile_approx

from starsieve.functions.numbers import finite_or_null, nan_to_null
from starsieve.operators import quantiles
from starsieve.operators.reshape import finite_cells
from starsieve.schema import FEATURES
from starsieve.workspace import create_local_df

PARSED_LABEL = (
    "CASE WHEN label IN ('1', '1.0') THEN 1 WHEN label IN ('0', '0.0') THEN 0 END"
)
IS_LABELLED = "label IN ('1', '1.0', '0', '0.0')"

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUARTILE_SKETCH_ACCURACY = 4000


def with_parsed_label(df: DataFrame) -> DataFrame:
    """Parse the label string to 1 or 0. Any other value, such as ``NA``, becomes null."""
    return df.withColumn("label", expr(PARSED_LABEL))


def filter_labelled(df: DataFrame) -> DataFrame:
    return with_parsed_label(df.filter(IS_LABELLED))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    return df.withColumns({name: expr(nan_to_null(name)) for name in FEATURES})


def class_balance(df: DataFrame) -> DataFrame:
    """Return labelled row counts and shares by mission, by class and by class within a mission."""
    counts = (
        df.groupBy("mission", "label")
        .count()
        .groupingSets(
            [("mission",), ("label",), ("mission", "label")], "mission", "label"
        )
        .agg(
            expr("elt(int(grouping_id()) + 1, 'both', 'mission', 'class') AS scope"),
            F.sum("count").alias("n_rows"),
        )
    )
    total = "sum(n_rows) OVER (PARTITION BY scope, IF(scope = 'both', mission, NULL))"
    return counts.selectExpr(
        "scope", "mission", "label", "n_rows", f"n_rows / {total} AS share"
    )


def missing_rates(df: DataFrame) -> DataFrame:
    """Count missing and infinite values per mission and feature, ranked by most missing."""
    count_exprs = ", ".join(
        f"struct(count({nan_to_null(name)}) AS n_present, '{name}' AS feature, "
        f"count_if(abs({name}) = double('inf')) AS n_infinite)"
        for name in FEATURES
    )
    return (
        df.groupBy("mission")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"sort_array(array({count_exprs})) AS features"),
        )
        .selectExpr("mission", "n_rows", "posexplode(features) AS (worse, counts)")
        .selectExpr(
            "mission",
            "counts.feature",
            "n_rows",
            "n_rows - counts.n_present AS n_missing",
            "counts.n_infinite",
            "(n_rows - counts.n_present) / n_rows AS missing_rate",
            "worse + 1 AS place",
        )
    )


def _reindex_by_features(
    spark: SparkSession, features: Sequence[str], stats_df: DataFrame
) -> DataFrame:
    features_df = create_local_df(
        spark, enumerate(features), "column_no int, feature string"
    )
    return features_df.join(stats_df, "column_no", "left").fillna(0, ["n_finite"])


def feature_summary(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    fills: Collection[str] = ("median",),
) -> DataFrame:
    """Compute the count, min, max and mean of each feature's finite values.

    ``fills`` selects the more expensive imputation statistics to add: the exact ``median`` and
    ``most_frequent`` (the mode, with ties broken by the smallest value).
    """
    long_df = finite_cells(df, [], features)
    summaries = long_df.groupBy("column_no").agg(
        expr("count(*) AS n_finite"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        expr("avg(value) AS mean_value"),
    )
    if "median" in fills:
        medians = quantiles.column_medians(long_df).selectExpr(
            "column_no", "median AS median_value"
        )
        summaries = summaries.join(medians, "column_no")
    if "most_frequent" in fills:
        mode_expr = expr("min(struct(-count, value)).value AS most_frequent_value")
        modes = (
            long_df.groupBy("column_no", "value")
            .count()
            .groupBy("column_no")
            .agg(mode_expr)
        )
        summaries = summaries.join(modes, "column_no")
    return _reindex_by_features(df.sparkSession, features, summaries)


def approx_quartiles(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the count and approximate quartiles of each feature's finite values in one pass."""
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], _QUARTILE_SKETCH_ACCURACY)
    stats_df = (
        finite_cells(df, [], features)
        .groupBy("column_no")
        .agg(expr("count(*) AS n_finite"), quartiles.alias("quartiles"))
    )
    return _reindex_by_features(df.sparkSession, features, stats_df).selectExpr(
        "feature",
        "n_finite",
        "quartiles[0] AS lower_quartile",
        "quartiles[1] AS median_value",
        "quartiles[2] AS upper_quartile",
    )


def impute_from_other_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Impute non-finite values with the feature's exact median over the other folds.

    If the other folds have no finite value for a feature, it is set to null for the whole fold.
    """
    train_filters = [f"fold != {fold}" for fold in range(n_folds)]
    medians = (
        quantiles.column_medians(finite_cells(df, ["fold"], FEATURES), train_filters)
        .groupBy(col("subset").alias("fold"))
        .agg(
            *(
                expr(f"max(IF(column_no = {index}, median, NULL)) AS {name}_fill")
                for index, name in enumerate(FEATURES)
            )
        )
    )
    # The medians have one row per fold, so they are safe to broadcast.
    return df.join(broadcast(medians), "fold", "left").selectExpr(
        *(
            (
                f"nvl2({name}_fill, coalesce({finite_or_null(name)}, {name}_fill), NULL) AS {name}"
                if name in FEATURES
                else name
            )
            for name in df.columns
        )
    )
