"""Batch and streaming inference using broadcast models and vectorised UDFs, with no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from starsieve.functions.text import quoted
from starsieve.ml.model import ScoringBatch, Model
from starsieve.workspace import ship_package

Routes = Mapping[Hashable, Sequence[Model]]

# Takes a route's models, feature columns by name and row count; returns an output vector per row.
Evaluator = Callable[[Sequence[Model], Mapping[str, np.ndarray], int], np.ndarray]

# Only fully grown forests scale with the training data size; the default stack stays under 32 MB.
MAX_BROADCAST_MODEL_BYTES = 1 << 30


def _predict_probabilities(
    models: Sequence[Model], columns: Mapping[str, np.ndarray], n_rows: int
) -> np.ndarray:
    batch = ScoringBatch(columns, n_rows)
    return np.hstack([batch.probabilities(model) for model in models])


def _score(
    evaluate: Evaluator,
    routes: Routes,
    route_keys: pa.Array,
    columns: Mapping[str, np.ndarray],
) -> pa.Array:
    scored_rows = [np.empty(0, np.intp)]
    results = [pa.array([], pa.list_(pa.float64()))]
    for key, models in routes.items():
        rows = pc.indices_nonzero(pc.equal(route_keys, key)).to_numpy().astype(np.intp)
        if len(rows) and models:
            scores = evaluate(
                models, {name: col[rows] for name, col in columns.items()}, len(rows)
            )
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * scores.shape[1]
            values = pa.array(scores.ravel(), mask=np.isnan(scores).ravel())
            scored_rows.append(rows)
            results.append(pa.ListArray.from_arrays(offsets, values))
    result_indices = np.full(len(route_keys), -1)
    result_indices[np.concatenate(scored_rows)] = np.arange(sum(map(len, scored_rows)))
    return pa.concat_arrays(results).take(
        pa.array(result_indices, mask=result_indices < 0)
    )


def broadcast_routes(spark: SparkSession, routes: Routes) -> Broadcast:
    """Broadcast the models to the executors, raising ``ValueError`` if they are too large."""
    total_bytes = sum(model.nbytes for models in routes.values() for model in models)
    if total_bytes > MAX_BROADCAST_MODEL_BYTES:
        raise ValueError(
            f"{total_bytes} bytes of models are too many for one pass; score with fewer"
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(dict(routes))


def evaluate_by_route(
    df: DataFrame, route_col: Column | str, routes: Routes, evaluate: Evaluator
) -> Column:
    """Return an array column that applies ``evaluate`` to each row using its route's models.

    NaN values become null, and the whole array is null for an unknown route.
    """
    model_features = {
        name for models in routes.values() for model in models for name in model.fills
    }
    feature_cols = [name for name in df.columns if name in model_features]
    routes_broadcast = broadcast_routes(df.sparkSession, routes)

    def score(*arrays: pa.Array) -> pa.Array:
        columns = [array.to_numpy(zero_copy_only=False) for array in arrays[1:]]
        return _score(
            evaluate,
            routes_broadcast.value,
            arrays[0],
            dict(zip(feature_cols, columns, strict=True)),
        )

    # Declared nondeterministic so that a filter on the result does not score every row again.
    return arrow_udf(score, "array<double>").asNondeterministic()(
        route_col, *map(quoted, feature_cols)
    )


def with_routed_probabilities(
    df: DataFrame, route_col: Column | str, routes: Routes
) -> DataFrame:
    """Add a ``probabilities`` array column with predictions from the models on each row's route.

    A binary model contributes its planet probability; a multiclass model contributes one value per
    class. A model's values are null if any of its input features is infinite, and the whole array
    is null for an unknown route.
    """
    return df.withColumn(
        "probabilities",
        evaluate_by_route(df, route_col, routes, _predict_probabilities),
    )


def with_probabilities(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Like ``with_routed_probabilities``, with the same models for every row."""
    return with_routed_probabilities(df, lit(0), {0: models})


def with_margin(df: DataFrame, model: Model, output_col: str) -> DataFrame:
    """Add a column with a boosted model's log-odds: its intercept plus the row's leaf values."""
    routes_broadcast = broadcast_routes(df.sparkSession, {0: [model]})
    feature_cols = list(model.fills)

    def predict_margins(*arrays: pa.Array) -> pa.Array:
        [boosted_model], n_rows = routes_broadcast.value[0], len(arrays[0])
        columns = {
            name: array.to_numpy(zero_copy_only=False)
            for name, array in zip(feature_cols, arrays)
        }
        leaf_values = boosted_model.trees.leaf_values(
            boosted_model.matrix(columns, n_rows)
        )
        return pa.array(sum(leaf_values, np.full(n_rows, boosted_model.intercept)))

    return df.withColumn(
        output_col, arrow_udf(predict_margins, "double")(*map(quoted, feature_cols))
    )


def add_leaf_values(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Increment each column named in ``models`` by its model's leaf values, in tree order."""
    for column, model in models.items():
        routes_broadcast = broadcast_routes(df.sparkSession, {0: [model]})
        leaf_sum_udf = arrow_udf(_make_leaf_sum_fn(routes_broadcast), "double")
        df = df.withColumn(column, leaf_sum_udf(*map(quoted, [column, *model.fills])))
    return df


def _make_leaf_sum_fn(routes_broadcast: Broadcast) -> Callable[..., pa.Array]:
    def sum_leaf_values(*arrays: pa.Array) -> pa.Array:
        [model] = routes_broadcast.value[0]
        initial_scores, *columns = (
            array.to_numpy(zero_copy_only=False) for array in arrays
        )
        features = model.matrix(
            dict(zip(model.fills, columns, strict=True)), len(initial_scores)
        )
        return pa.array(sum(model.trees.leaf_values(features), initial_scores))

    return sum_leaf_values


def with_planet_probability(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add ``p_confirmed`` using the binary model named in each row's ``model_name``."""
    routes = {name: [model] for name, model in models.items()}
    return with_routed_probabilities(df, "model_name", routes).selectExpr(
        "* EXCEPT (probabilities)", "try_element_at(probabilities, -1) AS p_confirmed"
    )
