"""Normalised feature importances for models in the ``saved_models`` schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from starsieve.functions.text import nested_literal
from starsieve.schema import FEATURES


def normalized_importances(models: DataFrame) -> DataFrame:
    """Return the normalised importance (``share``) and ``feature_no`` per model and feature.

    A model without importances, such as a stacking ensemble, gets uniform weights.
    """
    return models.select(
        "model_name",
        expr("map_from_arrays(features.name, features.importance) AS importances"),
        expr(
            "aggregate(features.importance, 0D, (sum, one) -> sum + nvl(one, 0D)) AS total"
        ),
        posexplode(nested_literal(FEATURES, "array<string>")).alias(
            "feature_no", "feature"
        ),
    ).selectExpr(
        "model_name",
        "feature_no",
        "feature",
        f"IF(total > 0, nvl(importances[feature], 0D) / total, 1 / {len(FEATURES)}) AS share",
    )
