"""Jobs that validate and score web form entries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starsieve.operators import forms, rules, scoring
from starsieve.schema import FEATURES
from starsieve.sources.model_table import read_models
from starsieve.sources.settings import read_feature_specs
from starsieve.sources.sinks import write_table
from starsieve.sources.tables import read_table
from starsieve.workspace import materialize, resolve_output_folder, run_concurrently


def _load_typed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return forms.parse_entries(read_table(spark, data_dir, "form_entries"))


def score_form_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entry with its selected model, marking it uncertain if below its threshold."""
    models = read_models(spark, data_dir).served()
    return scoring.score_forms(
        read_table(spark, data_dir, "form_entries"), models
    ).selectExpr(
        "entry_id",
        *FEATURES,
        "model_used",
        "classification",
        "confidence_score",
        "reasoning",
    )


def form_range_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each entry against the declared feature ranges and quarantine invalid entries.

    Writes ``clean_entries.parquet``, ``quarantine.parquet`` and ``violation_counts.parquet``.
    """
    folder = resolve_output_folder(spark, output_dir, "form_range_quarantine")
    specs = read_feature_specs(spark, data_dir)
    checked_df = forms.check_ranges(_load_typed_entries(spark, data_dir), specs)
    results_df = materialize(checked_df.withColumn("raw", expr("IF(clean, NULL, raw)")))
    entry_cols = ("entry_id", "submitted_at", "model_name", "threshold")
    outputs = {
        "clean_entries": results_df.filter("clean").selectExpr(*entry_cols, *FEATURES),
        "quarantine": results_df.filter("NOT clean").selectExpr(
            *entry_cols, "raw.*", "violations"
        ),
        "violation_counts": forms.violation_counts(results_df, specs),
    }
    run_concurrently(
        spark,
        [
            partial(write_table, df, f"{folder}/{name}.parquet")
            for name, df in outputs.items()
        ],
    )
    return results_df.select(
        "entry_id", "n_zeroed", "n_below", "n_above", "violations", "clean"
    )


def form_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries below and above each feature's range, to identify confusing form fields."""
    return forms.violation_counts(
        _load_typed_entries(spark, data_dir), read_feature_specs(spark, data_dir)
    )


def point_score_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entry by counting its plausible values, with a rule-based confidence."""
    scored_df = rules.score_with_rules(
        _load_typed_entries(spark, data_dir), read_feature_specs(spark, data_dir)
    )
    return scored_df.select(
        "entry_id", "flags_set", "points", "classification", "confidence"
    )


def rule_reasoning_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each rule-based classification: warnings, detection strength and signal quality."""
    scored_df = rules.score_with_rules(
        _load_typed_entries(spark, data_dir), read_feature_specs(spark, data_dir)
    )
    return rules.explain_rule_scores(scored_df).select(
        "entry_id", "classification", "indicators", "detection", "quality", "reasoning"
    )
