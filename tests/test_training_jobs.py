"""Full-size training job tests that check held-out metrics and written outputs."""

from __future__ import annotations

import csv
import json
import math
from collections import Counter

import numpy as np
import pytest
from starsieve.plans import serving, vetting
from starsieve.schema import FEATURES
from tests.brute_force import catalogs, evaluation, preparation, scoring
from tests.brute_force.basics import group_rows_by, number, select_fields
from tests.helpers import assert_same_rows, rows_of, table, copy_with_replaced_tables


def compute_auc(rows, score_col="oof_score"):
    return evaluation.roc_auc(
        [{"label": row["label"], "score": row[score_col]} for row in rows]
    )


def assert_is_cross_validation(rows, input_dir, n_folds):
    expected = (
        select_fields(row, "row_id", "label") for row in preparation.labelled(input_dir)
    )
    assert_same_rows(
        (select_fields(row, "row_id", "label") for row in rows), expected, ["row_id"]
    )
    for _, class_rows in group_rows_by(rows, "label"):
        fold_sizes = Counter(row["fold"] for row in class_rows)
        assert set(fold_sizes) == set(range(n_folds))
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    assert all(0 <= row["oof_score"] <= 1 for row in rows)
    assert all(row["oof_pred"] == (row["oof_score"] > 0.5) for row in rows)


def test_unlabelled_object_predictions_agree_with_archive_dispositions(
    spark, sample_dir, tmp_path
):
    rows = rows_of(vetting.vet_unlabelled_objects(spark, sample_dir, str(tmp_path)))
    model_dir = str(tmp_path / "models" / "model-vetting")
    expected = []
    for key, (first_row, *_), labelled_rows in catalogs.group_by_object(sample_dir):
        if not labelled_rows:
            p = scoring.predict_probability(
                model_dir,
                "vetting",
                preparation.impute_row(first_row, dict.fromkeys(FEATURES)),
            )
            expected.append(
                key
                | select_fields(first_row, "row_no")
                | scoring.verdict(p)
                | {"p_confirmed": p}
            )
    assert_same_rows(rows, expected, ["mission", "object_id"])

    label_map = {"CANDIDATE": 1, "FALSE POSITIVE": 0}
    archive_labels = {
        r["row_no"]: label_map.get(r["koi_pdisposition"])
        for r in table(sample_dir, "kepler_catalog")
    }
    kepler_rows = [
        row | {"label": archive_labels[row["row_no"]]}
        for row in rows
        if row["mission"] == "KEPLER"
    ]
    assert compute_auc(kepler_rows, "p_confirmed") >= 0.88


@pytest.mark.parametrize("n_rows", [0, 60])
def test_feature_absence_impact_matches_brute_force(
    spark, awkward_dir, tmp_path, n_rows
):
    rows = table(awkward_dir, "training_rows")[:n_rows]
    input_dir = copy_with_replaced_tables(awkward_dir, tmp_path, training_rows=rows)
    actual = rows_of(serving.feature_absence_impact(spark, input_dir))
    assert_same_rows(
        actual, scoring.feature_absence_impact(input_dir), ["model_name", "feature"]
    )
