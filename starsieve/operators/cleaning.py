"""Feature selection, imputation and standardisation of the unified table for model training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsieve.functions.numbers import double_literal, finite_or_null
from starsieve.operators.audits import SPARSITY_THRESHOLD
from starsieve.operators.folds import with_shuffled_rank
from starsieve.operators.quantiles import column_medians
from starsieve.operators.reshape import finite_cells, melt
from starsieve.schema import FEATURES, OBJECT_KEY
from starsieve.workspace import collect_bounded


@dataclass(frozen=True)
class CleaningRecipe:
    """Fitted preprocessing parameters, stored so they can be reapplied to new data.

    ``kept`` maps each retained feature to its ``fill``, ``mean`` and ``scale``.
    ``dropped`` maps each removed feature to the reason it was removed.
    """

    kept: dict[str, dict[str, float]]
    dropped: dict[str, str]


def _summarize_imputed_features(unified_df: DataFrame) -> DataFrame:
    """Compute statistics after median imputation for each feature that has a finite value.

    They are derived from the finite values and the missing count, so the imputed table is never
    scanned. The same holds for ``content``, a hash of the (object, value) pairs, because AND
    distributes over XOR.
    """
    observed_stats = (
        melt(unified_df, ["xxhash64(mission, object_id) AS object"], FEATURES)
        .withColumn("value", expr(finite_or_null("value")))
        .groupBy("column_no")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(value IS NULL) AS n_gaps"),
            expr("min(value) = max(value) AS is_constant"),
            expr("avg(value) AS known_mean"),
            expr("var_pop(value) AS known_variance"),
            expr("bit_xor(nvl2(value, object & xxhash64(value), 0)) AS known_content"),
            expr("bit_xor(nvl2(value, 0, object)) AS gap_objects"),
        )
    )
    medians = column_medians(finite_cells(unified_df, [], FEATURES))
    missing_rate = "n_gaps / n_rows"
    delta = "(median - known_mean)"
    return observed_stats.join(medians, "column_no").selectExpr(
        "column_no",
        "is_constant",
        f"n_gaps > {double_literal(SPARSITY_THRESHOLD)} * n_rows AS is_sparse",
        "median AS fill",
        f"known_mean + {missing_rate} * {delta} AS mean",
        f"sqrt((1 - {missing_rate}) * (known_variance + {missing_rate} * {delta} * {delta})) AS scale",
        "known_content ^ (gap_objects & xxhash64(median)) AS content",
    )


def fit_recipe(unified_df: DataFrame) -> CleaningRecipe:
    """Fit imputation and scaling parameters, dropping sparse, constant and duplicate features."""
    summary = collect_bounded(_summarize_imputed_features(unified_df)).to_pylist()
    stats_by_feature = {FEATURES[row["column_no"]]: row for row in summary}
    recipe = CleaningRecipe({}, {})
    feature_by_hash = {}
    for name in FEATURES:
        stats = stats_by_feature.get(name)
        if not stats or stats["is_sparse"]:
            recipe.dropped[name] = f"more than {SPARSITY_THRESHOLD:.0%} missing"
        elif stats["is_constant"] or not stats["scale"]:
            recipe.dropped[name] = "constant"
        elif (original := feature_by_hash.setdefault(stats["content"], name)) != name:
            recipe.dropped[name] = f"copy of {original}"
        else:
            recipe.kept[name] = {key: stats[key] for key in ("fill", "mean", "scale")}
    return recipe


def apply_recipe(unified_df: DataFrame, recipe: CleaningRecipe) -> DataFrame:
    """Return ``row_id``, the object key, the label and the imputed, standardised features."""

    def impute_and_scale_sql(name: str) -> str:
        fill, mean, scale = (
            double_literal(recipe.kept[name][key]) for key in ("fill", "mean", "scale")
        )
        return (
            f"(coalesce({finite_or_null(name)}, {fill}) - {mean}) / {scale} AS {name}"
        )

    scaled_df = unified_df.selectExpr(
        *OBJECT_KEY, "label", *map(impute_and_scale_sql, recipe.kept)
    )
    return with_shuffled_rank(scaled_df, [], OBJECT_KEY).selectExpr(
        "rank AS row_id", "* EXCEPT (rank)"
    )
