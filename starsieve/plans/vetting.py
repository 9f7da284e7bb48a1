"""Jobs that apply models to the catalogs and compare predictions with known labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from starsieve.functions.text import nested_literal
from starsieve.functions.verdicts import classify_with_threshold
from starsieve.ml.ensemble import Learner
from starsieve.ml.predict import with_probabilities
from starsieve.ml.training import fit_models, nullify_infinite
from starsieve.operators import rules, scoring
from starsieve.operators.unify import deduplicate_and_normalize
from starsieve.plans.catalogs import (
    load_mapped_catalogs,
    publish_unified,
    load_unified_catalogs,
)
from starsieve.plans.preparation import labelled_rows
from starsieve.plans.training import COMPACT_LEARNERS
from starsieve.schema import DEFAULT_MODEL, OBJECT_KEY, UNIFIED_COLUMNS
from starsieve.sources.model_table import read_models
from starsieve.sources.registry import ModelRegistry
from starsieve.sources.settings import read_feature_specs
from starsieve.sources.sinks import write_table
from starsieve.workspace import materialize, resolve_output_folder, repartition_if_small

# Disposition terms of objects awaiting confirmation.
CANDIDATE_TERMS = ("CANDIDATE", "PC")


def vet_unlabelled_objects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = COMPACT_LEARNERS["random_forest"],
) -> DataFrame:
    """Unify the raw catalogs, train, save and reload a model, then score the unlabelled objects.

    Writes the unified table, the registry ``models`` and ``verdicts.parquet``.
    """
    folder = resolve_output_folder(spark, output_dir, "vet_unlabelled_objects")
    objects = materialize(
        deduplicate_and_normalize(
            load_mapped_catalogs(spark, data_dir), keep_unlabelled=True
        )
    )
    unified = publish_unified(
        objects.filter("label IS NOT NULL").selectExpr(*UNIFIED_COLUMNS), folder
    )

    registry = ModelRegistry(spark, f"{folder}/models")
    training_rows = unified.withColumn("row_id", xxhash64(*OBJECT_KEY))
    registry.save(
        fit_models(training_rows, {"vetting": learner}), settings=repr(learner)
    )

    unlabelled = nullify_infinite(objects.filter("label IS NULL"))
    scored = with_probabilities(
        unlabelled, [registry.load("vetting")["vetting"]]
    ).selectExpr(*OBJECT_KEY, "row_no", "probabilities[0] AS p_confirmed")
    return write_table(
        scoring.with_classification(scored), f"{folder}/verdicts.parquet"
    )


def score_catalog_all_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every unified object with every served model, and flag labels all models contradict.

    Writes ``catalog_scores.parquet``.
    """
    folder = resolve_output_folder(spark, output_dir, "score_catalog_all_models")
    models = read_models(spark, data_dir).served()
    scores = scoring.flag_suspect_labels(
        load_unified_catalogs(spark, data_dir), models
    ).select(
        *OBJECT_KEY,
        "model_name",
        "label",
        "p_confirmed",
        "classification",
        "label_doubted",
    )
    return write_table(scores, f"{folder}/catalog_scores.parquet")


def follow_up_shortlist(
    spark: SparkSession,
    data_dir: str,
    per_mission: int = 100,
    min_probability: float = 0.7,
) -> DataFrame:
    """Select each mission's highest-scoring unconfirmed candidates for follow-up observation."""
    candidates = deduplicate_and_normalize(
        load_mapped_catalogs(spark, data_dir)
    ).filter(col("term").isin(*CANDIDATE_TERMS))
    model = read_models(spark, data_dir).load(DEFAULT_MODEL)
    # Spark applies the rank limit within each task first, so only its top rows are shuffled.
    rank_expr = (
        "row_number() OVER (PARTITION BY mission ORDER BY p_confirmed DESC, object_id)"
    )
    return (
        with_probabilities(candidates, [model])
        .selectExpr("*", "probabilities[0] AS p_confirmed")
        .filter(col("p_confirmed") >= min_probability)
        .selectExpr(
            *OBJECT_KEY,
            f"{rank_expr} AS place",
            "p_confirmed",
            "period_d",
            "prad_re",
            "epoch_bjd",
        )
        .filter(col("place") <= per_mission)
    )


def rules_versus_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted classes by true label for both rule sets and each thresholded served model."""
    models = read_models(spark, data_dir).served()
    scored = with_probabilities(
        repartition_if_small(labelled_rows(spark, data_dir)), list(models.values())
    )
    filled = rules.fill_missing_with_zero(
        scored.withColumnRenamed("probabilities", "by_model")
    )
    with_fallback = rules.classify_with_fallback_rules(filled).withColumnRenamed(
        "classification", "by_fallback"
    )
    classified = rules.score_with_rules(
        with_fallback, read_feature_specs(spark, data_dir)
    )

    classifier_names = nested_literal(
        ["fallback_rules", "point_score", *models], "array<string>"
    )
    class_exprs = ["by_fallback", "classification"]
    class_exprs += [
        classify_with_threshold(f"by_model[{index}]") for index in range(len(models))
    ]
    return (
        classified.selectExpr(
            "label",
            f"posexplode(array({', '.join(class_exprs)})) AS (judge_no, verdict)",
        )
        .groupBy(
            classifier_names[col("judge_no")].alias("judge"),
            col("verdict").alias("classification"),
        )
        .agg(
            expr("count_if(label = 1) AS positives"),
            expr("count_if(label = 0) AS negatives"),
        )
    )
