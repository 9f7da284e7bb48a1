"""Feature ablation: how omitting a feature at inference time affects a model's predictions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsieve.functions.text import nested_literal
from starsieve.ml.model import ScoringBatch, Model
from starsieve.ml.predict import broadcast_routes
from starsieve.schema import FEATURES
from starsieve.workspace import create_local_df, repartition_if_small

_STAT_COLUMNS = ("n_rows", "n_present", "shift", "spoiled", "mended")
_STATS_SCHEMA = (
    "model_name string, feature_no long, "
    "n_rows long, n_present long, shift double, spoiled long, mended long"
)


def _compute_ablation_stats(model: Model, batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield the ``_STAT_COLUMNS`` values per feature, rescoring only rows that have the feature."""
    columns = {name: batch[name].to_numpy(zero_copy_only=False) for name in FEATURES}
    base_probs = ScoringBatch(columns, len(batch)).probabilities(model)[:, -1]
    scorable = ~np.isnan(base_probs)
    is_planet = batch["label"].to_numpy() == 1
    for feature in FEATURES:
        present = scorable & np.isfinite(columns[feature])
        indices = np.flatnonzero(present & (feature in model.fills))
        other_columns = {
            name: values[indices] for name, values in columns.items() if name != feature
        }
        ablated_probs = ScoringBatch(other_columns, len(indices)).probabilities(model)[
            :, -1
        ]
        was_correct, is_correct = (
            (probs > 0.5) == is_planet[indices]
            for probs in (base_probs[indices], ablated_probs)
        )
        flip_counts = (was_correct & ~is_correct).sum(), (
            is_correct & ~was_correct
        ).sum()
        yield scorable.sum(), present.sum(), np.abs(
            base_probs[indices] - ablated_probs
        ).sum(), *flip_counts


def feature_ablation_impact(
    labelled_df: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Measure how each model's predictions change when a feature is replaced by its fill value.

    ``spoiled`` counts predictions that flip from correct to incorrect and ``mended`` the reverse;
    ``place`` ranks the features by the difference. Rows that a model cannot score are excluded.
    The input is scanned once, and only partial sums are shuffled.
    """
    spark = labelled_df.sparkSession
    broadcast_models = broadcast_routes(
        spark, {name: [model] for name, model in models.items()}
    )

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, (model,) in broadcast_models.value.items():
                keys = {
                    "model_name": [name] * len(FEATURES),
                    "feature_no": range(len(FEATURES)),
                }
                yield pa.record_batch(
                    keys
                    | dict(
                        zip(_STAT_COLUMNS, zip(*_compute_ablation_stats(model, batch)))
                    )
                )

    zero_rows = [
        (name, index, 0, 0, 0.0, 0, 0)
        for name in models
        for index in range(len(FEATURES))
    ]
    rank_window = "PARTITION BY model_name ORDER BY spoiled - mended DESC, feature_no"
    return (
        repartition_if_small(labelled_df.select("label", *FEATURES))
        .mapInArrow(compute_batch_stats, _STATS_SCHEMA)
        .union(create_local_df(spark, zero_rows, _STATS_SCHEMA))
        .groupBy("model_name", "feature_no")
        .agg(*(F.sum(name).alias(name) for name in _STAT_COLUMNS))
        .withColumn(
            "feature", nested_literal(FEATURES, "array<string>")[col("feature_no")]
        )
        .selectExpr(
            "model_name",
            "feature",
            "n_rows",
            "n_present",
            "try_divide(shift, n_rows) AS mean_shift",
            "spoiled",
            "mended",
            f"row_number() OVER ({rank_window}) AS place",
        )
    )
