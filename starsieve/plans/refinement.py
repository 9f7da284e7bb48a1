"""Jobs that improve the served models through continued boosting or hyperparameter tuning."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsieve.functions.text import nested_literal
from starsieve.ml.gradient_boosting import BoostedTrees, staged_log_loss
from starsieve.ml.journal import FitPaused, TrainingJournal
from starsieve.ml.kinds import default_learner, described
from starsieve.ml.pipelines import EnsembleClassifier
from starsieve.ml.training import extend_booster, fit_models, nullify_infinite
from starsieve.ml.tuning import grid, search_settings
from starsieve.plans.preparation import labelled_rows
from starsieve.schema import DEFAULT_SEED
from starsieve.sources import files
from starsieve.sources.model_table import read_models
from starsieve.sources.registry import ModelRegistry
from starsieve.sources.sinks import write_table
from starsieve.workspace import resolve_output_folder, repartition_if_small

DEFAULT_GRIDS: Mapping[str, Mapping[str, Sequence[Any]]] = {
    "random_forest": {"max_depth": (3, 10, 0)},
    "adaboost": {"max_depth": (1, 3)},
}

_CANDIDATES_SCHEMA = (
    "array<struct<kind: string, settings: struct<max_depth: int>, roc_auc: double, "
    "train_accuracy: double, best: boolean>>"
)


def extend_saved_booster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "lightgbm",
    n_trees: int = 800,
    first_attempt_trees: int = 400,
) -> DataFrame:
    """Continue boosting a saved model on the labelled rows and return the loss after each tree.

    The first attempt pauses once the model has ``first_attempt_trees`` trees. The second attempt,
    and any later call, resumes from the checkpoint in ``progress``. A checkpoint created with
    different data, hyperparameters or base trees is rejected. The new version is saved to the
    ``models`` registry, and the base model is left unchanged.
    """
    folder = resolve_output_folder(spark, output_dir, "extend_saved_booster")
    base_model = read_models(spark, data_dir).load(model_name)
    df = labelled_rows(spark, data_dir)
    model = base_model
    attempts = [0] * base_model.n_trees
    if n_trees > base_model.n_trees:
        learner = BoostedTrees(
            n_rounds=n_trees - base_model.n_trees, balance_classes=False
        )
        for pause_after in (first_attempt_trees - base_model.n_trees, None):
            journal = TrainingJournal(
                spark, f"{folder}/progress", pause_after=pause_after
            )
            with suppress(FitPaused):
                model = extend_booster(df, base_model, learner, journal=journal)
        attempts += journal.attempts(0)

    registry = ModelRegistry(spark, f"{folder}/models")
    registry.save(
        {model_name: model},
        random_state=DEFAULT_SEED,
        n_trees=model.n_trees,
        extends={
            "model_name": model_name,
            "n_trees": base_model.n_trees,
            "n_rows": base_model.n_rows,
        },
    )
    model_df = spark.read.parquet(registry.metadata(model_name)["model_path"])
    train_df = nullify_infinite(repartition_if_small(df)).withColumn("own", lit(True))
    losses = staged_log_loss(train_df, model, "own").filter("own")
    return (
        model_df.selectExpr("posexplode(trees) AS (tree_no, nodes)")
        .join(
            losses.selectExpr("round_no - 1 AS tree_no", "n_rows", "loss AS log_loss"),
            "tree_no",
        )
        .withColumn("attempt", nested_literal(attempts, "array<int>")[col("tree_no")])
        .select("tree_no", "attempt", "nodes", "n_rows", "log_loss")
    )


def tune_model_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grids: str | None = None,
    n_folds: int = 5,
) -> DataFrame:
    """Run a cross-validated grid search, then refit and save the candidate with the best ROC AUC.

    ``grids`` is a JSON object mapping each model type to its hyperparameter grid, for example
    ``{"stacking": {"forest.max_depth": [10, 0]}, "boosted_trees": {"max_leaves": [15, 31]}}``. The
    default tries shallow, deep and fully grown forests, and AdaBoost with depths 1 and 3.

    Writes each candidate's hyperparameters and metrics to ``candidates.json``, its out-of-fold
    scores to ``predictions.parquet``, the best candidate as an unfitted ``EnsembleClassifier`` to
    ``best_settings``, and that model refitted on all rows to the ``models`` registry.
    """
    folder = resolve_output_folder(spark, output_dir, "tune_model_settings")
    param_grids = json.loads(grids) if grids else DEFAULT_GRIDS
    df = labelled_rows(spark, data_dir)
    learners = [
        learner
        for kind, param_grid in param_grids.items()
        for learner in grid(default_learner(kind), param_grid)
    ]
    search = search_settings(df, learners, n_folds)
    candidates = [
        {"candidate": index, **described(trial.learner), "best": index == search.best}
        | {name: value for name, value in asdict(trial).items() if name != "learner"}
        for index, trial in enumerate(search.trials)
    ]
    files.write_json(spark, f"{folder}/candidates.json", candidates)

    best_learner = learners[search.best]
    best_candidate = candidates[search.best]
    EnsembleClassifier(best_learner).write().overwrite().save(f"{folder}/best_settings")
    ModelRegistry(spark, f"{folder}/models").save(
        fit_models(df, {best_candidate["kind"]: best_learner}),
        n_splits=n_folds,
        random_state=DEFAULT_SEED,
        settings=best_candidate["settings"],
        roc_auc=best_candidate["roc_auc"],
    )
    scores = write_table(search.scores, f"{folder}/predictions.parquet")
    candidate_struct = nested_literal(candidates, _CANDIDATES_SCHEMA)[col("candidate")]
    return scores.withColumn("own", candidate_struct).selectExpr(
        "own.kind AS model_kind",
        "own.settings.max_depth",
        *("row_id", "label", "fold", "oof_score"),
        *("own.roc_auc", "own.train_accuracy", "own.best"),
    )
