"""Tests of job recovery after injected failures and of idempotency on duplicate input."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starsieve.operators.reshape import last_per_key
from starsieve.plans import exports, streams
from starsieve.sources import files
from starsieve.sources.keyed_table import KeyedTable
from starsieve.sources.model_table import read_models
from starsieve.sources.registry import ModelRegistry
from starsieve.sources.settings import read_column_map, read_label_terms
from starsieve.sources.tables import SCHEMAS, read_table
from starsieve.streaming.backfill import ChangedInputError
from starsieve.streaming.unification import DownloadTracker
from starsieve.workspace import create_local_df, materialize, release
from tests.brute_force import catalogs, evaluation, scoring
from tests.brute_force import exports as exports_by_hand
from tests.helpers import assert_same_rows, rows_of, table, copy_with_replaced_tables

OBJECT_KEY = ["mission", "object_id"]


class Stopped(Exception):
    pass


def fail_at_marker(monkeypatch, suffix, after_writing):
    """Make the job fail just before or just after it writes a marker file."""
    original_write_text = files.write_text

    def failing_write_text(spark, path, text):
        if after_writing or not path.endswith(suffix):
            original_write_text(spark, path, text)
        if path.endswith(suffix):
            raise Stopped(path)

    monkeypatch.setattr(files, "write_text", failing_write_text)


@pytest.mark.parametrize(
    ("job", "module", "key", "after_writing"),
    [
        (streams.stream_run_metrics, evaluation, ["study_id", "model_name"], False),
        (streams.stream_request_traffic, scoring, ["hour_start", "endpoint"], True),
        (
            streams.stream_form_gate_counts,
            scoring,
            ["day", "model_used", "classification"],
            False,
        ),
        (streams.stream_unify_catalogs, catalogs, OBJECT_KEY, True),
        (streams.stream_export_upserts, exports_by_hand, OBJECT_KEY, True),
    ],
)
def test_stream_recovers_from_mid_batch_failure_without_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, job, module, key, after_writing
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        fail_at_marker(patch, "changes-000000001/_COMMITTED", after_writing)
        job(spark, awkward_dir, str(tmp_path))
    resumed_df = job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        rows_of(resumed_df), getattr(module, job.__name__)(awkward_dir), key
    )


@pytest.mark.parametrize(
    ("job", "module", "name", "key"),
    [
        (
            streams.stream_score_requests,
            scoring,
            "score_requests",
            "request_id position",
        ),
        (
            streams.stream_request_traffic,
            scoring,
            "score_requests",
            "hour_start endpoint",
        ),
        (
            streams.stream_run_metrics,
            evaluation,
            "past_predictions",
            "study_id model_name",
        ),
        (
            streams.stream_form_gate_counts,
            scoring,
            "form_entries",
            "day model_used classification",
        ),
        (
            streams.stream_unify_catalogs,
            catalogs,
            "kepler_catalog",
            "mission object_id",
        ),
        (
            streams.stream_export_upserts,
            exports_by_hand,
            "export_lines",
            "mission object_id",
        ),
    ],
)
def test_rerun_ingests_new_files_and_rejects_modified_files(
    spark, awkward_dir, tmp_path, job, module, name, key
):
    input_dir = copy_with_replaced_tables(awkward_dir, tmp_path / "in")
    output_dir = str(tmp_path / "out")
    table_path = Path(input_dir, f"{name}.parquet")
    rows = pq.read_table(table_path)
    is_early = rows[0].to_numpy() % 2 == 0
    table_path.unlink()
    table_path.mkdir()
    pq.write_table(rows.filter(is_early), table_path / "early.parquet")
    job(spark, input_dir, output_dir)
    pq.write_table(rows.filter(~is_early), table_path / "late.parquet")
    expected = getattr(module, job.__name__)(awkward_dir)
    assert_same_rows(rows_of(job(spark, input_dir, output_dir)), expected, key.split())
    pq.write_table(rows, table_path / "early.parquet")
    with pytest.raises(ChangedInputError, match="early.parquet"):
        job(spark, input_dir, output_dir)


@pytest.mark.parametrize("last_file", ["metadata.json", "manifest.json.pending"])
def test_failed_save_preserves_served_model(
    spark, tiny_dir, tmp_path, monkeypatch, last_file
):
    models = read_models(spark, tiny_dir)
    registry = ModelRegistry(spark, str(tmp_path))
    registry.save({"served": models.load("random_forest")}, note="old")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_at_marker(patch, last_file, after_writing=True)
        registry.save({"served": models.load("stacking")}, note="new")
    assert registry.load("served")["served"].combine == "mean"
    assert registry.metadata("served")["note"] == "old"
    registry.save({"served": models.load("stacking")})
    assert registry.load("served")["served"].combine == "stack"


def test_release_deletes_only_scratch_tables(spark, tiny_dir):
    source_df = read_table(spark, tiny_dir, "label_terms")
    scratch_df = materialize(source_df)
    paths = [df.inputFiles()[0] for df in (source_df, scratch_df)]
    release(source_df, scratch_df, scratch_df)
    assert [files.exists(spark, path) for path in paths] == [True, False]


def test_replayed_batch_does_not_duplicate_responses(spark, awkward_dir, tmp_path):
    streams.stream_score_requests(spark, awkward_dir, str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("progress/commits/[0-9]")) == [
        "0",
        "1",
        "2",
    ]
    for last_commit in tmp_path.glob("progress/commits/*2*"):
        last_commit.unlink()
    resumed = rows_of(streams.stream_score_requests(spark, awkward_dir, str(tmp_path)))
    assert_same_rows(
        resumed, scoring.stream_score_requests(awkward_dir), ["request_id", "position"]
    )


def test_multi_file_table_is_streamed_in_place(spark, awkward_dir, tmp_path):
    input_dir = copy_with_replaced_tables(awkward_dir, tmp_path / "in")
    output_dir = tmp_path / "out"
    table_path = Path(input_dir, "score_requests.parquet")
    rows = pq.read_table(table_path)
    table_path.unlink()
    table_path.mkdir()
    parts = [rows.take(list(range(offset, len(rows), 7))) for offset in range(7)]
    for i, part in enumerate(parts[:6]):
        pq.write_table(part, table_path / f"part-{i}.parquet")
    streams.stream_score_requests(spark, input_dir, str(output_dir))
    assert sorted(path.name for path in output_dir.glob("progress/commits/[0-9]")) == [
        "0",
        "1",
        "2",
    ]

    for last_commit in output_dir.glob("progress/commits/*2*"):
        last_commit.unlink()
    pq.write_table(parts[6], table_path / "years-old.parquet")
    os.utime(table_path / "years-old.parquet", (1e9, 1e9))
    resumed = rows_of(streams.stream_score_requests(spark, input_dir, str(output_dir)))
    assert_same_rows(
        resumed, scoring.stream_score_requests(awkward_dir), ["request_id", "position"]
    )
    assert not list(output_dir.glob("inbox/*/score_requests"))


@pytest.mark.parametrize("scattered_load", [0, 1])
def test_downloads_are_staged_only_if_first_load_splits_them_across_files(
    spark, awkward_dir, tmp_path, scattered_load
):
    input_dir = copy_with_replaced_tables(awkward_dir, tmp_path / "in")
    output_dir = tmp_path / "out"
    table_path = Path(input_dir, "export_lines.parquet")
    rows = pq.read_table(table_path)
    table_path.unlink()
    table_path.mkdir()
    file_ids = rows["file_id"].to_numpy()
    line_numbers = rows["line_no"].to_numpy()
    for load in range(2):
        partition_key = line_numbers if load == scattered_load else file_ids // 2
        for part in range(2):
            part_rows = rows.filter(
                (file_ids % 2 == load) & (partition_key % 2 == part)
            )
            pq.write_table(part_rows, table_path / f"{load}-{part}.parquet")
        result = streams.stream_export_upserts(spark, input_dir, str(output_dir))
    assert_same_rows(
        rows_of(result), exports_by_hand.stream_export_upserts(awkward_dir), OBJECT_KEY
    )
    staged_paths = list(output_dir.glob("inbox/*/export_lines"))
    assert len(staged_paths) == (2 if scattered_load == 0 else 0)
    assert len(list(output_dir.glob("progress/commits/[0-9]"))) >= 3


def test_redelivered_download_is_deduplicated(spark, awkward_dir, tmp_path):
    column_map = read_column_map(spark, awkward_dir)
    terms = read_label_terms(spark, awkward_dir)
    tracker = DownloadTracker(spark, str(tmp_path), column_map, terms)
    input_dir = str(tmp_path / "inbox")
    lines_df = read_table(spark, awkward_dir, "export_lines")
    lines_df.filter("file_id > 10").write.parquet(input_dir)
    query = tracker.start(
        spark.readStream.schema(SCHEMAS["export_lines"]).parquet(input_dir), "1 second"
    )
    try:
        query.processAllAvailable()
        lines_df.filter("file_id < 20").write.mode("append").parquet(input_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        rows_of(tracker.result()),
        exports_by_hand.stream_export_upserts(awkward_dir),
        OBJECT_KEY,
    )


def test_late_and_duplicate_downloads_merge_to_same_table(spark, awkward_dir, tmp_path):
    lines = table(awkward_dir, "export_lines")
    days = sorted({line["exported_at"] for line in lines})
    for name, batch_days in {"newer": days[1:], "older": days[:2]}.items():
        batch = [line for line in lines if line["exported_at"] in batch_days]
        input_dir = copy_with_replaced_tables(
            awkward_dir, tmp_path / name, export_lines=batch
        )
        merged_df = exports.merge_export_updates(
            spark, input_dir, str(tmp_path / "store")
        )
    assert_same_rows(
        rows_of(merged_df),
        exports_by_hand.merge_export_updates(awkward_dir),
        OBJECT_KEY,
    )


def test_failed_upsert_preserves_previous_table(spark, tmp_path, monkeypatch):
    def create_df(*pairs):
        return create_local_df(spark, pairs, "key string, version int")

    keyed_table = KeyedTable(
        spark, str(tmp_path), lambda df: last_per_key(df, ["key"], ["version"]), 2
    )
    assert not keyed_table.exists()
    keyed_table.upsert(create_df(("a", 1), (None, 1)))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_at_marker(patch, "_COMMITTED", after_writing=False)
        keyed_table.upsert(create_df(("a", 9)))
    assert dict(keyed_table.read().collect()) == {"a": 1, None: 1}

    keyed_table.upsert(create_df((None, 2)))
    assert not keyed_table.upsert(create_df(("a", 9)), batch=1)
    keyed_table.upsert(create_df(("b", 3)))
    assert [path.name for path in tmp_path.glob("snapshot-*")] == ["snapshot-000000001"]
    assert dict(keyed_table.read().collect()) == {"a": 1, None: 2, "b": 3}
    keyed_table.upsert(create_df(("b", 4)))
    assert sorted(path.name[-1] for path in tmp_path.glob("changes-*")) == ["2", "3"]
    assert dict(keyed_table.read().collect()) == {"a": 1, None: 2, "b": 4}
