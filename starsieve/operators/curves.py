"""Ranking metrics from ``label`` and ``score``: ROC and precision-recall curves and their AUC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsieve.functions.numbers import is_finite
from starsieve.functions.verdicts import compute_confidence
from starsieve.operators.ordering import cumulative_counts

IS_SCORED = f"label IN (0, 1) AND {is_finite('score')}"


def curve_points(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct score, accumulating counts by descending ``cutoff``.

    ``pos`` and ``neg`` count the rows at the cutoff, ``tp`` and ``fp`` those at or above it, and
    ``positives`` and ``negatives`` the whole group. Rows with an invalid label or score collapse
    into one point with a null cutoff and are not counted, so a group of only such rows still appears.
    """
    scores = predictions.selectExpr(
        *keys, "label", f"IF({IS_SCORED}, score, NULL) AS cutoff"
    )
    class_filters = {
        "pos": "label = 1 AND cutoff IS NOT NULL",
        "neg": "label = 0 AND cutoff IS NOT NULL",
    }
    return cumulative_counts(
        scores, keys, "cutoff", class_filters, descending=True
    ).withColumnsRenamed(
        {
            "pos_upto": "tp",
            "neg_upto": "fp",
            "pos_total": "positives",
            "neg_total": "negatives",
        }
    )


def compute_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact AUCs, ``n_points`` and the scored ``positives`` and ``negatives`` per group.

    ``roc_auc`` counts a tied pair as half. ``pr_auc`` uses the trapezoidal rule starting from
    recall 0 and precision 1, so it differs from both average precision and MLlib's ``areaUnderPR``.
    """
    return auc_from_points(curve_points(predictions, keys), keys)


def auc_from_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``compute_auc``, for points with ``cutoff``, ``pos``, ``neg``, ``tp`` and ``fp``."""
    prev_precision = "coalesce(try_divide(tp - pos, tp - pos + fp - neg), 1D)"
    sums = points.groupBy(*keys).agg(
        expr("sum(pos) AS positives"),
        expr("sum(neg) AS negatives"),
        expr("count(cutoff) AS n_points"),
        expr("sum(neg * (tp - pos / 2)) AS pairs_won"),
        expr(
            f"sum(pos * (try_divide(tp, tp + fp) + {prev_precision}) / 2) AS precisions"
        ),
    )
    return sums.selectExpr(
        "* EXCEPT (pairs_won, precisions)",
        "try_divide(pairs_won, double(positives) * negatives) AS roc_auc",
        "try_divide(precisions, positives) AS pr_auc",
    )


def recall_cutoffs(
    predictions: DataFrame, keys: Sequence[str], targets_permille: Sequence[int]
) -> DataFrame:
    """Return the highest cutoff that meets each recall target, with its metrics, per group."""
    targets = ", ".join(str(int(target)) for target in targets_permille)
    return (
        curve_points(predictions, keys)
        .filter("pos > 0")
        .selectExpr("*", f"explode(array({targets})) AS target_permille")
        .filter(
            "target_permille * positives BETWEEN 1000 * (tp - pos) + 1 AND 1000 * tp"
        )
        .selectExpr(
            *keys,
            "target_permille",
            "cutoff",
            "tp",
            "fp",
            "positives - tp AS fn",
            "tp / positives AS recall",
            "tp / (tp + fp) AS precision",
        )
    )


def sweep_confidence_thresholds(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute counts, coverage and accuracy per group at each confidence threshold from 0 to 100.

    A confidence is below an integer threshold if and only if its floor is, so rows are
    pre-aggregated by that floor and only the counts are exploded across thresholds.
    """
    level_counts = (
        predictions.filter(IS_SCORED)
        .groupBy(
            *keys, expr(f"floor(least({compute_confidence('score')}, 100D)) AS level")
        )
        .agg(
            expr("count(*) AS n"),
            expr("count_if(score > 0.5D) AS confirmed"),
            expr("count_if((score > 0.5D) = (label = 1)) AS correct"),
        )
    )

    def sum_accepted_sql(count_expr: str) -> str:
        return f"sum(IF(level >= threshold, {count_expr}, 0))"

    return (
        level_counts.selectExpr("*", "explode(sequence(0, 100)) AS threshold")
        .groupBy(*keys, "threshold")
        .agg(
            expr(f"sum(n) - {sum_accepted_sql('n')} AS uncertain"),
            expr(f"{sum_accepted_sql('confirmed')} AS called_confirmed"),
            expr(f"{sum_accepted_sql('n - confirmed')} AS called_false_positive"),
            expr(f"{sum_accepted_sql('n')} / sum(n) AS coverage"),
            expr(
                f"try_divide({sum_accepted_sql('correct')}, {sum_accepted_sql('n')}) AS accuracy"
            ),
        )
    )


def compute_calibration(
    predictions: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate per group and score bin.

    The group's ``log_loss`` and ``calibration_error`` (expected calibration error) are repeated on
    each of its bins. Scores outside [0, 1] are not valid probabilities and are excluded.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    weighted_error = "n_rows * abs(mean_score - positive_share)"
    return (
        predictions.filter("label IN (0, 1) AND score BETWEEN 0 AND 1")
        .groupBy(
            *keys, expr(f"int(least(floor({n_bins} * score), {n_bins - 1})) AS band")
        )
        .agg(
            expr("count(*) AS n_rows"),
            expr("avg(score) AS mean_score"),
            expr("avg(label) AS positive_share"),
            expr(
                "-sum(ln(greatest(IF(label = 1, score, 1 - score), pow(2, -52)))) AS loss"
            ),
        )
        .selectExpr(
            "* EXCEPT (loss)",
            f"sum(loss) {window} / sum(n_rows) {window} AS log_loss",
            f"sum({weighted_error}) {window} / sum(n_rows) {window} AS calibration_error",
        )
    )
