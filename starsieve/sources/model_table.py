"""Serialise models to and from rows in the ``saved_models`` schema.

Internally and externally trained models share this schema, so one scorer handles both.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsieve.ml.model import LEAF, BaseEstimator, Model, Trees
from starsieve.sources.tables import SCHEMAS, read_table
from starsieve.workspace import collect_bounded

MAX_MODELS = 1000

_TREE_COMBINERS = ("mean", "logistic", "softmax")


class ModelLoadError(ValueError):
    """Raised when a model is missing or cannot be used for scoring."""


class ModelTable:
    """A table of saved models, each decoded and validated on first access."""

    def __init__(self, models_df: DataFrame) -> None:
        table = collect_bounded(models_df, MAX_MODELS)
        self._trees = table["trees"]
        self._rows = {
            row["model_name"]: {**row, "index": index}
            for index, row in enumerate(
                table.drop_columns(["trees", "saved_at"]).to_pylist()
            )
        }
        self._models: dict[str, Model] = {}

    def served(self) -> dict[str, Model]:
        return {
            name: self.load(name)
            for name, row in sorted(self._rows.items())
            if row["served"]
        }

    def load(self, name: str) -> Model:
        if name not in self._rows:
            raise ModelLoadError(f"there is no model named {name!r}")
        if name not in self._models:
            self._models[name] = self._decode(self._rows[name])
        return self._models[name]

    def _decode(self, row: dict) -> Model:
        name, combine = row["model_name"], row["combine"]
        fill_values = {feature["name"]: feature["fill"] for feature in row["features"]}
        if None in fill_values.values():
            raise ModelLoadError(f"{name!r} lacks a fill value")
        trees = _decode_trees(name, self._trees[row["index"]].values, list(fill_values))
        base_combiners = [
            self._rows.get(base["model_name"], {}).get("combine")
            for base in row["bases"]
        ]
        is_stack = combine == "stack" and set(base_combiners) <= {"mean", "logistic"}
        is_tree_ensemble = combine in _TREE_COMBINERS and not base_combiners
        if not (is_stack or is_tree_ensemble) or (combine == "mean" and not len(trees)):
            raise ModelLoadError(
                f"{name!r} lacks the trees or members to combine by {combine!r}"
            )
        return Model(
            combine=combine,
            fills=fill_values,
            importances={
                feature["name"]: feature["importance"]
                for feature in row["features"]
                if feature["importance"] is not None
            },
            n_rows=row["n_rows"],
            trees=trees,
            intercept=row["intercept"],
            bases=[
                BaseEstimator(
                    base["model_name"], self.load(base["model_name"]), base["weight"]
                )
                for base in row["bases"]
            ],
        )


def _decode_trees(model_name: str, trees: pa.ListArray, features: list[str]) -> Trees:
    nodes = trees.flatten()
    tree_sizes = trees.value_lengths().to_numpy()
    roots = (np.cumsum(tree_sizes) - tree_sizes).astype(np.int32)

    def read_field(field: str) -> np.ndarray:
        return nodes.field(field).fill_null(0).to_numpy()

    feature_indices = pc.index_in(
        nodes.field("feature"), pa.array(features, pa.string())
    )
    if feature_indices.null_count != nodes.field("feature").null_count:
        raise ModelLoadError(
            f"{model_name!r} splits on a feature that it does not list"
        )
    feature_indices = feature_indices.fill_null(LEAF).to_numpy()
    children = (
        np.column_stack([read_field("low"), read_field("high")])
        + roots.repeat(tree_sizes)[:, None]
    )
    children[feature_indices == LEAF] = np.flatnonzero(feature_indices == LEAF)[:, None]
    return Trees(
        roots, feature_indices, read_field("threshold"), children, read_field("value")
    )


def _encode_trees(model: Model) -> pa.ListArray:
    trees = model.trees
    offsets = np.append(trees.roots, len(trees.feature)).astype(np.int32)
    is_leaf = trees.feature == LEAF
    children = (trees.children - trees.roots.repeat(np.diff(offsets))[:, None]).astype(
        np.int32
    )
    fields = {
        "feature": pa.array(list(model.fills), pa.string()).take(
            pa.array(trees.feature, mask=is_leaf)
        ),
        "threshold": pa.array(trees.threshold, mask=is_leaf),
        "low": pa.array(children[:, 0], mask=is_leaf),
        "high": pa.array(children[:, 1], mask=is_leaf),
        "value": pa.array(trees.value, mask=~is_leaf),
    }
    nodes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        [0, len(trees)], pa.ListArray.from_arrays(offsets, nodes)
    )


def _flatten_model(name: str, model: Model) -> Iterator[tuple[str, Model]]:
    yield name, model
    for base in model.bases:
        yield f"{name}/{base.name}", base.model


def model_to_dataframe(
    spark: SparkSession, name: str, model: Model, saved_at: datetime
) -> DataFrame:
    """Serialise a served model as one row, plus one row per base estimator if it is stacked."""
    spark_schema = StructType.fromDDL(SCHEMAS["saved_models"])
    arrow_schema = to_arrow_schema(spark_schema)
    components = dict(_flatten_model(name, model))
    rows = [
        {
            "model_name": component_name,
            "served": component_name == name,
            "saved_at": saved_at,
            "n_rows": component.n_rows,
            "combine": component.combine,
            "intercept": component.intercept,
            "features": [
                (feature, fill, component.importances.get(feature))
                for feature, fill in component.fills.items()
            ],
            "bases": [(f"{name}/{base.name}", base.weight) for base in component.bases],
        }
        for component_name, component in components.items()
    ]
    trees = pa.concat_arrays(
        [_encode_trees(component) for component in components.values()]
    )
    table = pa.Table.from_pylist(rows, arrow_schema).set_column(
        arrow_schema.get_field_index("trees"),
        "trees",
        trees.cast(arrow_schema.field("trees").type),
    )
    return spark.createDataFrame(table, spark_schema)


def read_models(spark: SparkSession, data_dir: str) -> ModelTable:
    return ModelTable(read_table(spark, data_dir, "saved_models"))


def read_served_names(spark: SparkSession, data_dir: str) -> list[str]:
    served_df = (
        read_table(spark, data_dir, "saved_models").where("served").select("model_name")
    )
    return sorted(collect_bounded(served_df, MAX_MODELS)["model_name"].to_pylist())
