"""Classification metrics from ``label`` and ``predicted``, with 1 as the positive class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, struct

from starsieve.functions.numbers import ratio_or_zero
from starsieve.operators import curves
from starsieve.operators.ordering import (
    BUCKET_COLUMN,
    with_previous,
    with_range_buckets,
)
from starsieve.schema import RUN_KEY

HAS_VALID_PREDICTION = "label IN (0, 1) AND predicted IN (0, 1)"

# Maps each confusion matrix cell to its (label, predicted) values.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

RATES = {
    "accuracy": ratio_or_zero("tp + tn", "tn + fp + fn + tp"),
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}


def confusion_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, confusion counts, class sizes and rates per group (batch or stream)."""
    counts = predictions.groupBy(*keys).agg(
        expr("count(*) AS n_rows"),
        *(
            expr(f"count_if(label = {label} AND predicted = {predicted}) AS {name}")
            for name, (label, predicted) in CONFUSION_CELLS.items()
        ),
    )
    return counts.selectExpr(
        "*",
        "tp + fn AS positives",
        "tn + fp AS negatives",
        *(f"{formula} AS {name}" for name, formula in RATES.items()),
    )


def classification_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``confusion_metrics`` plus the exact ``roc_auc`` and ``pr_auc`` of ``score``."""
    # Pack the keys into a struct to make the join null-safe.
    join_key = struct(*keys).alias("_group")
    auc_df = curves.compute_auc(predictions, keys).select(join_key, "roc_auc", "pr_auc")
    confusion_df = confusion_metrics(predictions, keys).select(join_key, "*")
    return confusion_df.join(auc_df, "_group", "left").drop("_group")


def report_lines_sql(title: str, n_folds: str) -> str:
    """Build SQL for the standard text report lines of a ``classification_metrics`` row."""

    def format_metric(caption: str, name: str) -> str:
        return f"'{caption}: ' || string(bround(CAST({name} AS DECIMAL(10, 9)), 4))"

    lines = [
        f"format_string('%s OOF metrics (StratifiedKFold, K=%d)', {title}, {n_folds})",
        format_metric("Accuracy", "accuracy"),
        format_metric("Precision", "precision"),
        format_metric("Recall", "recall"),
        format_metric("F1 Score", "f1"),
        format_metric("ROC AUC", "roc_auc"),
        format_metric("PR AUC", "pr_auc"),
        "format_string('Confusion Matrix [TN, FP, FN, TP]: [%d, %d, %d, %d]', tn, fp, fn, tp)",
        "format_string('Positives: %d  Negatives: %d', positives, negatives)",
    ]
    return f"array_compact(array({', '.join(lines)}))"


def run_reports(predictions: DataFrame) -> DataFrame:
    """Build the text report ``lines`` for each run."""
    fold_counts = predictions.groupBy(*RUN_KEY).agg(
        count_distinct("fold").alias("n_folds")
    )
    return (
        classification_metrics(predictions, RUN_KEY)
        .join(fold_counts, list(RUN_KEY))
        .selectExpr(*RUN_KEY, f"{report_lines_sql('model_name', 'n_folds')} AS lines")
    )


def leaderboard(predictions: DataFrame) -> DataFrame:
    """Rank the runs within each study and add the F1 change since the model's previous study."""
    runs = classification_metrics(predictions, RUN_KEY).select(
        *RUN_KEY, *RATES, "roc_auc"
    )
    bucketed = with_range_buckets(runs, ["model_name", "study_id"])

    def rank_by(metric: str) -> str:
        return f"rank() OVER (PARTITION BY study_id ORDER BY {metric} DESC NULLS LAST)"

    return with_previous(bucketed, ["model_name"], ["study_id"], ["f1"]).selectExpr(
        f"* EXCEPT ({BUCKET_COLUMN}, previous)",
        f"{rank_by('f1')} AS f1_place",
        f"{rank_by('recall')} AS recall_place",
        f"IF(roc_auc IS NULL, NULL, {rank_by('roc_auc')}) AS auc_place",
        "f1 - previous.f1 AS f1_change",
    )


def fold_f1_stats(predictions: DataFrame) -> DataFrame:
    """Compute summary statistics of F1 across the folds of each run."""
    valid_df = predictions.filter(f"{HAS_VALID_PREDICTION} AND fold IS NOT NULL")
    return (
        confusion_metrics(valid_df, [*RUN_KEY, "fold"])
        .groupBy(*RUN_KEY)
        .agg(
            expr("int(count(*)) AS n_folds"),
            expr("avg(f1) AS mean_f1"),
            expr(
                "IF(count(*) > 1 AND min(f1) = max(f1), 0D, stddev_samp(f1)) AS sd_f1"
            ),
            expr("min(f1) AS min_f1"),
            expr("max(f1) AS max_f1"),
            expr("min(struct(f1, fold)).fold AS worst_fold"),
        )
    )


def pairwise_disagreement(predictions: DataFrame) -> DataFrame:
    """Count the shared objects that each model classifies correctly, per study and model pair.

    Objects are first aggregated by pattern: which models scored them and which were wrong. Pairs
    are generated from the few distinct patterns, which avoids a self-join of the predictions.
    """
    patterns = (
        predictions.filter(HAS_VALID_PREDICTION)
        .groupBy("study_id", "object_no")
        .agg(
            expr("sort_array(collect_set(model_name)) AS models"),
            expr(
                "sort_array(collect_set(IF(label = predicted, NULL, model_name))) AS wrong"
            ),
        )
        .groupBy("study_id", "models", "wrong")
        .agg(expr("count(*) AS objects"))
    )
    pairs = (
        patterns.selectExpr("*", "posexplode(models) AS (earlier, model_b)")
        .selectExpr("*", "explode(slice(models, 1, earlier)) AS model_a")
        .selectExpr(
            "*",
            "NOT array_contains(wrong, model_a) AS a_right",
            "NOT array_contains(wrong, model_b) AS b_right",
        )
    )
    return pairs.groupBy("study_id", "model_a", "model_b").agg(
        expr("sum(objects) AS shared_objects"),
        expr("sum(IF(a_right AND b_right, objects, 0)) AS both_right"),
        expr("sum(IF(a_right AND NOT b_right, objects, 0)) AS only_a_right"),
        expr("sum(IF(b_right AND NOT a_right, objects, 0)) AS only_b_right"),
        expr("sum(IF(a_right OR b_right, 0, objects)) AS both_wrong"),
    )


def latest_metrics(predictions: DataFrame) -> DataFrame:
    """Return each model's rates from its latest study with at least one valid prediction."""
    runs = confusion_metrics(predictions.filter(HAS_VALID_PREDICTION), RUN_KEY)
    return (
        runs.groupBy("model_name")
        .agg(
            F.max(struct(col("study_id").alias("latest_study"), *RATES)).alias("latest")
        )
        .select("model_name", "latest.*")
    )
