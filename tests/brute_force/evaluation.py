from __future__ import annotations

import math
import statistics
from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np

from tests.brute_force.basics import (
    group_rows_by,
    is_finite,
    select_fields,
    safe_divide,
)
from tests.helpers import table

RATE_METRICS = ("accuracy", "precision", "recall", "f1")


def group_predictions_by_run(folder):
    return group_rows_by(table(folder, "past_predictions"), "study_id", "model_name")


def filter_valid_predictions(rows):
    return [
        row for row in rows if row["label"] in (0, 1) and row["predicted"] in (0, 1)
    ]


def filter_valid_scores(rows):
    return [row for row in rows if row["label"] in (0, 1) and is_finite(row["score"])]


def split_scores_by_label(rows):
    return [
        np.array([r["score"] for r in filter_valid_scores(rows) if r["label"] == label])
        for label in (1, 0)
    ]


def compute_confusion_metrics(rows):
    counts = Counter((row["label"], row["predicted"]) for row in rows)
    tn = counts[0, 0]
    fp = counts[0, 1]
    fn = counts[1, 0]
    tp = counts[1, 1]
    return dict(tn=tn, fp=fp, fn=fn, tp=tp) | {
        "accuracy": safe_divide(tp + tn, tn + fp + fn + tp, 0.0),
        "precision": safe_divide(tp, tp + fp, 0.0),
        "recall": safe_divide(tp, tp + fn, 0.0),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn, 0.0),
    }


def roc_auc(rows):
    pos, neg = split_scores_by_label(rows)
    twice_u_statistic = int(
        2 * (pos[:, None] > neg).sum() + (pos[:, None] == neg).sum()
    )
    return (
        float(Fraction(twice_u_statistic, 2 * len(pos) * len(neg)))
        if len(pos) and len(neg)
        else None
    )


def points(rows):
    """Cutoff, true positives and false positives, from the highest cutoff down."""
    pos, neg = split_scores_by_label(rows)
    cutoffs = sorted({*pos.tolist(), *neg.tolist()}, reverse=True)
    return [
        (cutoff, int((pos >= cutoff).sum()), int((neg >= cutoff).sum()))
        for cutoff in cutoffs
    ]


def pr_auc(rows):
    if not (positives := len(split_scores_by_label(rows)[0])):
        return None
    curve = [
        (0.0, 1.0),
        *((tp / positives, tp / (tp + fp)) for _, tp, fp in points(rows)),
    ]
    return sum((r1 - r0) * (p0 + p1) / 2 for (r0, p0), (r1, p1) in pairwise(curve))


def run_confusion_metrics(folder):
    for key, rows in group_predictions_by_run(folder):
        labels = [row["label"] for row in filter_valid_predictions(rows)]
        class_counts = dict(positives=labels.count(1), negatives=labels.count(0))
        yield key | compute_confusion_metrics(rows) | class_counts | {
            "skipped_rows": len(rows) - len(labels)
        }


def stream_run_metrics(folder):
    return [
        key | {"rows_seen": len(rows)} | compute_confusion_metrics(rows)
        for key, rows in group_predictions_by_run(folder)
    ]


def run_roc_auc(folder):
    for key, rows in group_predictions_by_run(folder):
        pos, neg = split_scores_by_label(rows)
        yield key | {
            "positives": len(pos),
            "negatives": len(neg),
            "roc_auc": roc_auc(rows),
        }


def run_pr_auc(folder):
    return [
        key | dict(n_points=len(points(rows)), pr_auc=pr_auc(rows))
        for key, rows in group_predictions_by_run(folder)
    ]


def within_tolerance(exact, tolerance):
    return (
        None
        if exact is None
        else lambda value: abs(value - exact) <= tolerance and value <= 1
    )


def approx_run_auc(folder):
    for roc, pr in zip(run_roc_auc(folder), run_pr_auc(folder), strict=True):
        yield roc | {
            "roc_auc": within_tolerance(roc["roc_auc"], 0.005),
            "pr_auc": within_tolerance(pr["pr_auc"], 0.01),
        }


def run_curve_points(folder):
    for key, rows in group_predictions_by_run(folder):
        pos, neg = split_scores_by_label(rows)
        for cutoff, tp, fp in points(rows):
            yield key | {
                "cutoff": cutoff,
                "tp": tp,
                "fp": fp,
                "precision": tp / (tp + fp),
                "recall": safe_divide(tp, len(pos)),
                "false_positive_rate": safe_divide(fp, len(neg)),
            }


def format_metrics_report(title, rows):
    confusion = compute_confusion_metrics(rows)
    metrics = {
        "Accuracy": confusion["accuracy"],
        "Precision": confusion["precision"],
        "Recall": confusion["recall"],
        "F1 Score": confusion["f1"],
        "ROC AUC": roc_auc(rows),
        "PR AUC": pr_auc(rows),
    }
    return [
        f"{title} OOF metrics (StratifiedKFold, K={len({row['fold'] for row in rows} - {None})})",
        *(
            f"{metric}: {Decimal(f'{value:.9f}').quantize(Decimal('0.0001'), ROUND_HALF_EVEN)}"
            for metric, value in metrics.items()
            if value is not None
        ),
        f"Confusion Matrix [TN, FP, FN, TP]: {[confusion['tn'], confusion['fp'], confusion['fn'], confusion['tp']]}",
        f"Positives: {confusion['tp'] + confusion['fn']}  Negatives: {confusion['tn'] + confusion['fp']}",
    ]


def run_report_text(folder):
    for key, rows in group_predictions_by_run(folder):
        for line_no, line in enumerate(
            format_metrics_report(key["model_name"], rows), 1
        ):
            yield key | {"line_no": line_no, "line": line}


def model_leaderboard(folder):
    leaderboard = [
        key
        | select_fields(compute_confusion_metrics(rows), *RATE_METRICS)
        | {"roc_auc": roc_auc(rows)}
        for key, rows in group_predictions_by_run(folder)
    ]

    def rank_in_study(run, metric):
        study_values = [
            other[metric] or 0
            for other in leaderboard
            if other["study_id"] == run["study_id"]
        ]
        return (
            None
            if run[metric] is None
            else 1 + sum(value > run[metric] for value in study_values)
        )

    for run in leaderboard:
        prior_f1_by_study = {
            other["study_id"]: other["f1"]
            for other in leaderboard
            if other["model_name"] == run["model_name"]
            and other["study_id"] < run["study_id"]
        }
        yield run | {
            "f1_place": rank_in_study(run, "f1"),
            "recall_place": rank_in_study(run, "recall"),
            "auc_place": rank_in_study(run, "roc_auc"),
            "f1_change": (
                run["f1"] - prior_f1_by_study[max(prior_f1_by_study)]
                if prior_f1_by_study
                else None
            ),
        }


def metrics_by_mission(folder):
    for key, rows in group_rows_by(
        table(folder, "past_predictions"), "model_name", "mission"
    ):
        rates = select_fields(compute_confusion_metrics(rows), *RATE_METRICS)
        yield key | rates | {
            "n_judged": len(filter_valid_predictions(rows)),
            "roc_auc": roc_auc(rows),
        }


def fold_metric_spread(folder):
    for key, rows in group_predictions_by_run(folder):
        folds = group_rows_by(
            (row for row in filter_valid_predictions(rows) if row["fold"] is not None),
            "fold",
        )
        if f1_by_fold := {
            fold_key["fold"]: compute_confusion_metrics(fold_rows)["f1"]
            for fold_key, fold_rows in folds
        }:
            yield key | {
                "n_folds": len(f1_by_fold),
                "mean_f1": statistics.mean(f1_by_fold.values()),
                "sd_f1": (
                    statistics.stdev(f1_by_fold.values())
                    if len(f1_by_fold) > 1
                    else None
                ),
                "min_f1": min(f1_by_fold.values()),
                "max_f1": max(f1_by_fold.values()),
                "worst_fold": min(sorted(f1_by_fold), key=f1_by_fold.get),
            }


def fold_class_weights(folder):
    for key, rows in group_predictions_by_run(folder):
        valid_rows = [
            row for row in rows if row["label"] in (0, 1) and row["fold"] is not None
        ]
        for fold in {row["fold"] for row in valid_rows}:
            train_labels = [row["label"] for row in valid_rows if row["fold"] != fold]
            yield key | {
                "fold": fold,
                "train_positives": train_labels.count(1),
                "train_negatives": train_labels.count(0),
                "positive_weight": train_labels.count(0)
                / (train_labels.count(1) + 1e-9),
                "balanced_positive": safe_divide(
                    len(train_labels), 2 * train_labels.count(1)
                ),
                "balanced_negative": safe_divide(
                    len(train_labels), 2 * train_labels.count(0)
                ),
            }


def recall_target_cutoffs(folder):
    for key, rows in group_predictions_by_run(folder):
        positives = len(split_scores_by_label(rows)[0])
        for target in (950, 990, 995) if positives else ():
            cutoff, tp, fp = next(
                p for p in points(rows) if 1000 * p[1] >= target * positives
            )
            counts = dict(
                target_permille=target, cutoff=cutoff, tp=tp, fp=fp, fn=positives - tp
            )
            yield key | counts | {"recall": tp / positives, "precision": tp / (tp + fp)}


def model_disagreement(folder):
    for key, rows in group_rows_by(
        filter_valid_predictions(table(folder, "past_predictions")), "study_id"
    ):
        correctness = {}
        for group_key, group in group_rows_by(rows, "model_name", "object_no"):
            is_correct = all(row["label"] == row["predicted"] for row in group)
            correctness.setdefault(group_key["model_name"], {})[
                group_key["object_no"]
            ] = is_correct
        for a, b in combinations(sorted(correctness), 2):
            if counts := Counter(
                (correctness[a][n], correctness[b][n])
                for n in correctness[a].keys() & correctness[b]
            ):
                yield key | {
                    "model_a": a,
                    "model_b": b,
                    "shared_objects": counts.total(),
                    "both_right": counts[True, True],
                    "only_a_right": counts[True, False],
                    "only_b_right": counts[False, True],
                    "both_wrong": counts[False, False],
                }


def confidence_gate_sweep(folder):
    for key, rows in group_rows_by(
        filter_valid_scores(table(folder, "past_predictions")), "model_name"
    ):
        for threshold in range(101):
            confident_rows = [
                row
                for row in rows
                if 100 * max(row["score"], 1 - row["score"]) >= threshold
            ]
            yield key | {
                "threshold": threshold,
                "uncertain": len(rows) - len(confident_rows),
                "called_confirmed": sum(row["score"] > 0.5 for row in confident_rows),
                "called_false_positive": sum(
                    row["score"] <= 0.5 for row in confident_rows
                ),
                "coverage": len(confident_rows) / len(rows),
                "accuracy": safe_divide(
                    sum((r["score"] > 0.5) == r["label"] for r in confident_rows),
                    len(confident_rows),
                ),
            }


def run_calibration(folder):
    binned_rows = [
        row | {"band": min(int(10 * row["score"]), 9)}
        for row in filter_valid_scores(table(folder, "past_predictions"))
        if 0 <= row["score"] <= 1
    ]
    for run_key, rows in group_rows_by(binned_rows, "study_id", "model_name"):
        true_class_probs = [
            row["score"] if row["label"] else 1 - row["score"] for row in rows
        ]
        total_log_loss = sum(-math.log(max(prob, 2**-52)) for prob in true_class_probs)
        bins = [
            bin_key
            | {
                "n_rows": len(bin_rows),
                "mean_score": sum(row["score"] for row in bin_rows) / len(bin_rows),
            }
            | {"positive_share": sum(row["label"] for row in bin_rows) / len(bin_rows)}
            for bin_key, bin_rows in group_rows_by(rows, "band")
        ]
        weighted_error = sum(
            stats["n_rows"] * abs(stats["mean_score"] - stats["positive_share"])
            for stats in bins
        )
        for bin_stats in bins:
            yield run_key | bin_stats | {
                "log_loss": total_log_loss / len(rows),
                "calibration_error": weighted_error / len(rows),
            }
