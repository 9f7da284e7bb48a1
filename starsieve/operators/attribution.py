"""Feature attribution: how much each feature of a record contributes to a model's output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, explode, expr, when

from starsieve.functions.text import nested_literal, quoted
from starsieve.ml.contributions import explained_outputs
from starsieve.ml.model import Model
from starsieve.ml.predict import evaluate_by_route
from starsieve.schema import FEATURES

# Absolute contributions within this tolerance of the largest are treated as ties.
_TIE_TOLERANCE = 1e-9


def feature_contributions(
    df: DataFrame,
    models: Mapping[str, Model],
    key: Sequence[str],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute feature contributions, returning one row per record and ``tree_model``.

    ``tree_model`` is the model in ``model_name`` or, for a stack, each of its base models. Each
    feature column holds an exact Shapley value. These sum to ``model_output`` minus ``baseline``,
    the output for an empty record. ``top_feature`` has the largest absolute contribution (the
    first one on ties) and is null if all are zero. Records that cannot be scored are excluded.
    """
    tree_models = {
        name: {base.name: base.model for base in model.bases} or {name: model}
        for name, model in models.items()
    }
    routes = {
        name: [model]
        for members in tree_models.values()
        for name, model in members.items()
    }
    names = {name: list(members) for name, members in tree_models.items()}
    tree_model_names = nested_literal(names, "map<string, array<string>>")[
        col("model_name")
    ]
    exploded_df = df.withColumn("tree_model", explode(tree_model_names))
    explanation = evaluate_by_route(
        exploded_df, "tree_model", routes, partial(explained_outputs, tuple(features))
    )
    top_position = expr(
        f"int(array_position(transform(sizes, size -> size >= largest - {_TIE_TOLERANCE}D), true))"
    )
    top_feature = element_at(
        nested_literal(list(features), "array<string>"), top_position
    )
    return (
        exploded_df.select(*key, "tree_model", explanation.alias("found"))
        .filter("found[0] IS NOT NULL")
        .selectExpr(
            "*",
            f"transform(slice(found, 3, {len(features)}), one -> abs(one)) AS sizes",
        )
        .selectExpr("*", "array_max(sizes) AS largest")
        .withColumn("top_feature", when(col("largest") > 0, top_feature))
        .selectExpr(
            *key,
            "tree_model",
            "found[0] AS baseline",
            "found[1] AS model_output",
            *(
                f"found[{index}] AS {quoted(name)}"
                for index, name in enumerate(features, 2)
            ),
            "top_feature",
        )
    )
