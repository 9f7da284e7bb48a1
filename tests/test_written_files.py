"""Tests that verify job output files by reading them back without Spark."""

from __future__ import annotations

import csv
import json
import math
from collections import Counter

import numpy as np
import pytest
from starsieve.operators.training_table import filter_labelled
from starsieve.plans import (
    audits,
    catalogs,
    exports,
    forms,
    preparation,
    requests,
    serving,
)
from starsieve.schema import FEATURES, UNIFIED_COLUMNS
from starsieve.sources.training_csv import read_training_csv
from tests.brute_force import catalogs as catalogs_by_hand
from tests.brute_force import exports as exports_by_hand
from tests.brute_force import preparation as preparation_by_hand
from tests.brute_force import scoring as scoring_by_hand
from tests.brute_force.basics import select_fields
from tests.helpers import (
    assert_same_rows,
    read_json_lines,
    rows_of,
    settings,
    read_parquet_rows,
    table,
    copy_with_replaced_tables,
)

OBJECT_KEY = ["mission", "object_id"]


def read_csv_rows(csv_dir):
    for part_path in csv_dir.glob("part-*"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            yield from csv.DictReader(csv_file)


def test_rerun_overwrites_unified_parquet_and_csv(
    spark, tiny_dir, awkward_dir, tmp_path
):
    catalogs.unify_catalogs(spark, tiny_dir, str(tmp_path))
    catalogs.unify_catalogs(spark, awkward_dir, str(tmp_path))
    expected = catalogs_by_hand.unify_catalogs(awkward_dir)
    assert_same_rows(
        read_parquet_rows(tmp_path / "unified.parquet"), expected, OBJECT_KEY
    )
    csv_rows = list(read_csv_rows(tmp_path / "unified.csv"))
    assert tuple(csv_rows[0]) == UNIFIED_COLUMNS
    typed_rows = (
        row | {n: float(row[n]) if row[n] else None for n in UNIFIED_COLUMNS[3:]}
        for row in csv_rows
    )
    assert_same_rows(typed_rows, expected, OBJECT_KEY)


def test_dropped_columns_report_is_written_per_mission(spark, tiny_dir, tmp_path):
    catalogs.dropped_columns_report(spark, tiny_dir, str(tmp_path))
    text = (tmp_path / "dropped_columns_KEPLER.txt").read_text()
    unmapped_lines = "  - koi_kepmag\n  - koi_score\n  - koi_tce_plnt_num\n"
    assert f"[other/unmapped for v1] (3):\n{unmapped_lines}" in text
    assert "[uncertainty/limits (excluded for v1)] (22):" in text
    assert text.endswith(
        "  - object_id: kepler_name, kepoi_name\n  - source_id_raw: kepler_name, kepoi_name\n"
    )
    assert (
        "[other/unmapped for v1] (67):"
        in (tmp_path / "dropped_columns_K2.txt").read_text()
    )
    assert (
        "[redundant/alternate encoding] (9):"
        in (tmp_path / "dropped_columns_TESS.txt").read_text()
    )


def test_eda_report_contents(spark, tiny_dir, tmp_path):
    catalogs.catalog_eda_report(spark, tiny_dir, str(tmp_path))
    text = (tmp_path / "eda_report.txt").read_text(encoding="utf-8")
    lines = [line.split() for line in text.splitlines()]
    assert (
        ["KEPLER/used", "17"] in lines
        and ["K2/total", "94"] in lines
        and [
            "ror",
            "1.000000",
        ]
        in lines
    )
    assert ", ".join(UNIFIED_COLUMNS) in text


def test_feature_rationale_report_contents(spark, awkward_dir, tmp_path):
    catalogs.feature_rationale_report(spark, awkward_dir, str(tmp_path))
    text = (tmp_path / "feature_rationale.md").read_text(encoding="utf-8")
    assert (
        tuple(line[4:-1] for line in text.splitlines() if line.startswith("## `"))
        == UNIFIED_COLUMNS
    )
    assert "| KEPLER | `koi_depth` |  | fraction → ppm (×1,000,000) |" in text
    assert (
        "## Label-only sources\n\n- KEPLER: koi_disposition, koi_pdisposition\n" in text
    )


def test_cleaned_table_is_imputed_standardized_and_loadable(spark, data_dir, tmp_path):
    rows = rows_of(catalogs.clean_training_table(spark, data_dir, str(tmp_path)))
    unified = catalogs_by_hand.unify_catalogs(data_dir)
    expected = [
        select_fields(row, *OBJECT_KEY, "label") | {"row_id": bool} for row in unified
    ]
    for name, finite_values in preparation_by_hand.get_finite_values(unified).items():
        if len(finite_values) >= 0.05 * len(unified):
            fill_values = {name: np.median(finite_values)}
            values = np.array(
                [
                    preparation_by_hand.impute_row(row, fill_values)[name]
                    for row in unified
                ]
            )
            for row, value in zip(
                expected, (values - values.mean()) / values.std(), strict=True
            ):
                row[name] = value
    assert_same_rows(rows, expected, OBJECT_KEY)
    assert sorted(row["row_id"] for row in rows) == list(range(1, len(rows) + 1))
    assert (
        json.loads((tmp_path / "recipe.json").read_text())["dropped"]["ror"]
        == "more than 95% missing"
    )
    loaded_df = filter_labelled(
        read_training_csv(spark, str(tmp_path / "training.csv"))
    )
    expected_csv_rows = (
        dict.fromkeys(FEATURES) | row | {"object_id": row["object_id"] or None}
        for row in rows
    )
    assert_same_rows(rows_of(loaded_df), expected_csv_rows, OBJECT_KEY)


def test_dropped_duplicates_reference_retained_row(spark, awkward_dir, tmp_path):
    audits.duplicate_object_audit(spark, awkward_dir, str(tmp_path))
    expected = [
        key | {"row_no": row["row_no"], "kept_row_no": rows[0]["row_no"]}
        for key, _, rows in catalogs_by_hand.group_by_object(awkward_dir)
        for row in rows[1:]
    ]
    assert_same_rows(
        read_parquet_rows(tmp_path / "dropped_rows.parquet"),
        expected,
        ["mission", "row_no"],
    )


@pytest.mark.parametrize(
    "job", [exports.read_export_records, exports.unify_export_files]
)
def test_malformed_lines_are_quarantined(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    raw_lines = {
        (row["file_id"], row["line_no"]): row["line"]
        for row in table(awkward_dir, "export_lines")
    }
    expected = [
        select_fields(row, "file_id", "line_no", "verdict")
        | {"line": raw_lines[row["file_id"], row["line_no"]]}
        for row in exports_by_hand.read_export_records(awkward_dir)
        if row["fields"] is None
    ]
    assert {row["verdict"] for row in expected} == {"broken_quote", "too_many_fields"}
    assert_same_rows(
        read_parquet_rows(tmp_path / "quarantine.parquet"),
        expected,
        ["file_id", "line_no"],
    )


def test_load_report_counts_unlabelled_rows(spark, awkward_dir, tmp_path):
    n_labelled = preparation.load_training_csv(
        spark, awkward_dir, str(tmp_path)
    ).count()
    report = json.loads((tmp_path / "load_report.json").read_text())
    assert report == {"rows_read": 160, "rows_without_label": 160 - n_labelled}


def test_writes_accepted_records_and_quarantines_rejected_requests(
    spark, awkward_dir, tmp_path
):
    requests.validate_requests(spark, awkward_dir, str(tmp_path))
    expected_accepted = [
        key
        | select_fields(request, "received_at", "model_name")
        | {name: record.get(name) for name in FEATURES}
        for key, request, record, _ in scoring_by_hand.answers(awkward_dir)
    ]
    accepted = rows_of(spark.read.parquet(str(tmp_path / "accepted_records.parquet")))
    assert_same_rows(accepted, expected_accepted, ["request_id", "position"])
    columns = ("request_id", "body", "verdict")
    expected_rejected = [
        select_fields(r, *columns)
        for r in scoring_by_hand.requests(awkward_dir)
        if r["verdict"] != "accepted"
    ]
    quarantined = [
        select_fields(row, *columns)
        for row in read_parquet_rows(tmp_path / "quarantine.parquet")
    ]
    assert_same_rows(quarantined, expected_rejected, ["request_id"])


def assert_response_matches_row(response, row, input_dir):
    features = scoring_by_hand.models(input_dir)[row["model_used"]]["features"]
    is_scored = row["p_confirmed"] is not None
    probabilities = {
        "False Positive": row["p_false_positive"],
        "Confirmed": row["p_confirmed"],
    }
    importances = {
        f["name"]: f["importance"] for f in features if f["importance"] is not None
    }
    assert response == select_fields(
        row, "classification", "confidence_score", "model_used"
    ) | {
        "probabilities": probabilities if is_scored else {},
        "feature_importance": importances if is_scored else {},
        "prediction_reasoning": row["reasoning"]
        + ("" if is_scored else f" {row['cause']}"),
    }


def test_single_request_responses_match_result_rows(spark, awkward_dir, tmp_path):
    rows = rows_of(serving.score_single_requests(spark, awkward_dir, str(tmp_path)))
    written = {
        line["request_id"]: line
        for line in read_json_lines(tmp_path / "responses.json")
    }
    assert {row["status"] for row in rows} == {200, 400, 422, 500} and len(
        written
    ) == len(rows)
    for row in rows:
        assert written[row["request_id"]]["status"] == row["status"]
        assert bool(written[row["request_id"]]["cause"]) == (row["status"] != 200)
        if row["status"] == 200:
            assert_response_matches_row(
                written[row["request_id"]]["response"], row, awkward_dir
            )


def test_batch_responses_preserve_record_order(spark, awkward_dir, tmp_path):
    rows = rows_of(serving.score_batch_requests(spark, awkward_dir, str(tmp_path)))
    batch_requests = [
        req
        for req in scoring_by_hand.requests(awkward_dir)
        if req["endpoint"] == "batch"
    ]
    written = {
        line["request_id"]: line["responses"]
        for line in read_json_lines(tmp_path / "responses.json")
    }
    batch_sizes = {
        req["request_id"]: len(req["records"])
        for req in batch_requests
        if req["verdict"] == "accepted"
    }
    assert {
        request_id: len(responses) for request_id, responses in written.items()
    } == batch_sizes and 0 in batch_sizes.values()
    for row in rows:
        assert_response_matches_row(
            written[row["request_id"]][row["position"] - 1], row, awkward_dir
        )
    expected_rejected = [
        {
            "request_id": req["request_id"],
            "status": scoring_by_hand.HTTP_STATUS_BY_ERROR[req["verdict"]],
        }
        for req in batch_requests
        if req["verdict"] != "accepted"
    ]
    assert_same_rows(
        read_json_lines(tmp_path / "refused.json"), expected_rejected, ["request_id"]
    )


def test_large_batch_is_partitioned_for_scoring_and_written_as_one_list(
    spark, tiny_dir, tmp_path
):
    records = [{"snr": n % 50, "mes": 7} for n in range(20_000)]
    bodies = [
        json.dumps(
            {"data": records, "model_name": "adaboost", "notes": ["x" * 10**6] * 20}
        ),
        # Synthetic edge case: unpaired surrogates, which are not valid Unicode characters.
        '{"data": [{"\\ud800": 1, "\\udc00": 2, "?": 3}]}',
    ]
    batch_requests = [
        {"request_id": n, "endpoint": "batch", "body": body}
        for n, body in enumerate(bodies)
    ]
    input_dir = copy_with_replaced_tables(
        tiny_dir, tmp_path / "in", score_requests=batch_requests
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scored_df = serving.score_batch_requests(spark, input_dir, str(tmp_path))
    assert len(scored_df.inputFiles()) > 4
    written = {
        line["request_id"]: line["responses"]
        for line in read_json_lines(tmp_path / "responses.json")
    }
    sorted_rows = rows_of(scored_df.filter("request_id = 0").orderBy("position"))
    assert len(sorted_rows) == len(records) and len(written[1]) == 1
    assert [response["confidence_score"] for response in written[0]] == [
        r["confidence_score"] for r in sorted_rows
    ]
    assert serving.rule_classify_records(spark, input_dir).count() == len(records) + 1


def test_error_responses_include_every_failure(spark, awkward_dir, tmp_path):
    failures_df = serving.failed_request_causes(spark, awkward_dir, str(tmp_path))
    written = [
        line.pop("detail") | line for line in read_json_lines(tmp_path / "errors.json")
    ]
    assert_same_rows(
        written, rows_of(failures_df.drop("endpoint")), ["request_id", "position"]
    )


def test_three_class_importances_sum_to_one(spark, tiny_dir, tmp_path):
    serving.score_three_class_records(spark, tiny_dir, str(tmp_path))
    importances = json.loads((tmp_path / "importances.json").read_text())
    assert set(importances) == set(FEATURES) and math.isclose(
        sum(importances.values()), 1
    )


def test_rule_based_responses_include_all_feature_importances(
    spark, awkward_dir, tmp_path
):
    serving.rule_classify_records(spark, awkward_dir, str(tmp_path))
    written = {
        (r["request_id"], r["position"]): r
        for r in read_json_lines(tmp_path / "responses.json")
    }
    for key, _, record in scoring_by_hand.records(awkward_dir):
        response = written.pop(tuple(key.values()))
        importances = {
            name: float(value) for name, value in response["feature_importance"].items()
        }
        assert importances == {name: abs(value) / 100 for name, value in record.items()}
        assert response["model_used"] == "rule-based"
        assert response["probabilities"][response["classification"]] == 0.7
    assert not written


def test_form_entries_are_split_into_valid_and_quarantined(
    spark, awkward_dir, tmp_path
):
    validation_rows = rows_of(
        forms.form_range_quarantine(spark, awkward_dir, str(tmp_path))
    )
    violations = {row["entry_id"]: row["violations"] for row in validation_rows}
    valid_rows, invalid_rows = [], []
    for entry, values, _ in scoring_by_hand.load_typed_entries(awkward_dir):
        if invalid_features := violations[entry["entry_id"]]:
            invalid_rows.append(
                select_fields(entry, "entry_id", *FEATURES)
                | {"violations": invalid_features}
            )
        else:
            valid_rows.append(select_fields(entry, "entry_id") | values)
    for name, expected in {
        "clean_entries": valid_rows,
        "quarantine": invalid_rows,
    }.items():
        written = [
            select_fields(row, *expected[0])
            for row in read_parquet_rows(tmp_path / f"{name}.parquet")
        ]
        assert_same_rows(written, expected, ["entry_id"])
    counts = read_parquet_rows(tmp_path / "violation_counts.parquet")
    expected_counts = Counter(
        name for row in invalid_rows for name in row["violations"].split(",")
    )
    assert (
        Counter({row["feature"]: row["n_below"] + row["n_above"] for row in counts})
        == expected_counts
    )
