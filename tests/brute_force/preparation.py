from __future__ import annotations

import math
import statistics
from itertools import combinations
from operator import itemgetter

from starsieve.schema import FEATURES
from tests.brute_force.basics import (
    filter_finite,
    group_rows_by,
    is_finite,
    is_missing,
    median,
    select_fields,
    pearson,
)
from tests.helpers import table

LABELS = {"1": 1, "1.0": 1, "0": 0, "0.0": 0}


def training_rows(folder):
    rows = sorted(table(folder, "training_rows"), key=itemgetter("row_id"))
    return [row | {"label": LABELS.get(row["label"])} for row in rows]


def labelled(folder):
    return [row for row in training_rows(folder) if row["label"] is not None]


def get_finite_values(rows):
    return {name: filter_finite(row[name] for row in rows) for name in FEATURES}


def medians(rows):
    return {
        name: median(values)
        for name, values in get_finite_values(rows).items()
        if values
    }


def impute_row(row, fill_values):
    return {
        name: row[name] if is_finite(row[name]) else fill
        for name, fill in fill_values.items()
    }


def load_training_csv(folder):
    for row in labelled(folder):
        null_features = {name: None for name in FEATURES if is_missing(row[name])}
        yield row | null_features | {
            name: row[name] or None for name in ("mission", "object_id")
        }


def class_balance_by_mission(folder):
    rows = labelled(folder)
    grouping_sets = {
        "mission": ["mission"],
        "class": ["label"],
        "both": ["mission", "label"],
    }
    for scope, keys in grouping_sets.items():
        for key, group in group_rows_by(rows, *keys):
            population = [
                row
                for row in rows
                if scope != "both" or row["mission"] == key["mission"]
            ]
            counts = {"n_rows": len(group), "share": len(group) / len(population)}
            yield {"scope": scope, "mission": None, "label": None} | key | counts


def missing_rates_by_mission(folder):
    for key, rows in group_rows_by(training_rows(folder), "mission"):
        missing = {
            name: sum(is_missing(row[name]) for row in rows) for name in FEATURES
        }
        for rank, name in enumerate(
            sorted(FEATURES, key=lambda name: (-missing[name], name)), 1
        ):
            yield key | {
                "feature": name,
                "n_rows": len(rows),
                "n_missing": missing[name],
                "n_infinite": sum(math.isinf(row[name] or 0) for row in rows),
                "missing_rate": missing[name] / len(rows),
                "place": rank,
            }


def feature_correlation_matrix(folder):
    rows = training_rows(folder)
    for a, b in combinations(["label", *FEATURES], 2):
        pairs = [
            (row[a], row[b]) for row in rows if is_finite(row[a]) and is_finite(row[b])
        ]
        r = pearson(pairs)
        yield dict(
            column_a=a,
            column_b=b,
            n_pairs=len(pairs),
            correlation=r,
            high=abs(r or 0) >= 0.9,
        )


def fit_preprocessor(folder):
    values_by_feature = get_finite_values(labelled(folder))
    selected_features = [name for name in FEATURES if values_by_feature[name]]
    for name, values in values_by_feature.items():
        yield {
            "feature": name,
            "n_finite": len(values),
            "kept": bool(values),
            "slot": selected_features.index(name) if values else None,
            "mean_value": statistics.fmean(values) if values else None,
            "median_value": median(values),
            "most_frequent_value": min(statistics.multimode(values), default=None),
        }


def approx_feature_medians(folder):
    def make_quantile_check(quantile, values):
        def is_within_tolerance(estimate):
            if not values:
                return estimate is None
            below = sum(v < estimate for v in values)
            above = sum(v > estimate for v in values)
            tolerance = 0.001 * len(values) + 1
            return (
                below <= quantile * len(values) + tolerance
                and above <= (1 - quantile) * len(values) + tolerance
            )

        return is_within_tolerance

    for name, values in get_finite_values(labelled(folder)).items():
        yield {
            "feature": name,
            "n_finite": len(values),
            "lower_quartile": make_quantile_check(0.25, values),
            "median_value": make_quantile_check(0.5, values),
            "upper_quartile": make_quantile_check(0.75, values),
        }


def impute_out_of_fold(folder):
    rows = [
        row | {"fold": 5 * index // len(group)}
        for _, group in group_rows_by(labelled(folder), "label")
        for index, row in enumerate(group)
    ]
    for key, fold_rows in group_rows_by(rows, "fold"):
        fill_values = medians([row for row in rows if row["fold"] != key["fold"]])
        for row in fold_rows:
            yield select_fields(row, "row_id", "label", "fold") | dict.fromkeys(
                FEATURES
            ) | impute_row(row, fill_values)
