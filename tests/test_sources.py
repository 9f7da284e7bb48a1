"""Tests for CSV ingestion, model and preprocessor persistence, and the CLI."""

from __future__ import annotations

import csv
import io
import json
import gzip
import math
import random
import os

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from starsieve import cli
from starsieve.ml.model import ScoringBatch
from starsieve.ml.preprocessing import NumericPreprocessor, NumericPreprocessorModel
from starsieve.plans import catalogs, exports, preparation, serving
from starsieve.schema import FEATURES
from starsieve.sources import csv_records
from starsieve.sources.csv_folder import read_csv_folder
from starsieve.sources.model_table import ModelLoadError, read_models
from starsieve.sources.registry import ModelRegistry
from starsieve.sources.settings import (
    read_column_map,
    read_feature_specs,
    read_label_terms,
)
from starsieve.sources.training_csv import read_csv_table
from starsieve.workspace import create_local_df
from tests.brute_force import catalogs as catalogs_by_hand
from tests.brute_force import exports as exports_by_hand
from tests.brute_force import preparation as preparation_by_hand
from tests.brute_force.basics import group_rows_by
from tests.helpers import (
    assert_same_rows,
    rows_of,
    settings,
    read_parquet_rows,
    table,
    copy_with_replaced_tables,
)


def test_unify_csv_folder_matches_unified_export_lines(spark, awkward_dir, tmp_path):
    lines = sorted(table(awkward_dir, "export_lines"), key=lambda line: line["line_no"])
    for file_key, file_lines in group_rows_by(
        lines, "file_id", "mission", "exported_at"
    ):
        file_id = file_key["file_id"]
        mission = file_key["mission"]
        path = (
            tmp_path
            / "in"
            / (
                f"{mission}/{file_id}.csv"
                if file_id % 2
                else f"{mission.lower()}_{file_id}"
            )
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        line_end, encoding = ("\n", "utf-8") if file_id % 3 else ("\r\n", "utf-8-sig")
        path.write_bytes(
            "".join(line["line"] + line_end for line in file_lines).encode(encoding)
        )
        os.utime(path, (0, file_key["exported_at"].timestamp() + file_id))
    unified_df = exports.unify_csv_folder(
        spark, str(tmp_path / "in"), awkward_dir, str(tmp_path / "out")
    )
    expected = [
        row | {"file_id": bool}
        for row in exports_by_hand.unify_export_files(awkward_dir)
    ]
    assert_same_rows(rows_of(unified_df), expected, ["mission", "object_id"])


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    text = "".join(f"{line_no}\n" for line_no in range(1, 3001))
    (tmp_path / "k2.csv").write_text(text)
    (tmp_path / "tess.csv.gz").write_bytes(gzip.compress(text.encode()))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = rows_of(read_csv_folder(spark, str(tmp_path)))
    assert len(lines) == 6000 and all(
        line["line"] == str(line["line_no"]) for line in lines
    )
    assert len(group_rows_by(lines, "file_id", "mission")) == 2


def test_read_csv_folder_raises_when_path_has_no_mission(spark, tmp_path):
    (tmp_path / "k25.csv").write_text("a\n")
    with pytest.raises(Exception, match="no mission is named in .*k25.csv"):
        read_csv_folder(spark, str(tmp_path))


def test_imported_catalogs_unify_with_default_settings(spark, tiny_dir, tmp_path):
    (tmp_path / "in").mkdir()
    for mission, stem in {
        "kepler": "cumulative_1",
        "k2": "k2pandc_1",
        "tess": "TOI_1",
    }.items():
        rows = catalogs_by_hand.load_catalog(tiny_dir, mission)
        with open(
            tmp_path / "in" / f"{stem}.csv", "w", encoding="utf-8", newline=""
        ) as csv_file:
            csv_file.write("# A comment, as the archive writes them\n")
            columns = list(rows[0])[1:]
            writer = csv.DictWriter(
                csv_file, columns, extrasaction="ignore", quoting=csv.QUOTE_ALL
            )
            writer.writeheader()
            writer.writerows(rows)
    tables_dir = str(tmp_path / "tables")
    assert exports.import_catalogs(spark, str(tmp_path / "in"), tables_dir).isEmpty()
    for reader in (read_column_map, read_label_terms, read_feature_specs):
        assert reader(spark, tables_dir) == reader(spark, tiny_dir)
    unified = rows_of(catalogs.unify_catalogs(spark, tables_dir))
    assert_same_rows(
        unified, catalogs_by_hand.unify_catalogs(tiny_dir), ["mission", "object_id"]
    )


def test_large_csv_is_split_even_with_multiline_fields(spark, tmp_path):
    lines = "row_id,label,note\n" + "".join(f'{n},1,"a ""b"""\n' for n in range(3000))
    (tmp_path / "plain.csv").write_text(lines + '3000,0,5" disk\n')
    (tmp_path / "spanning.csv").write_text(lines + '3000,0,"two\nlines"\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        plain_df = read_csv_table(spark, f"{tmp_path}/plain.csv")
        multiline_df = read_csv_table(spark, f"{tmp_path}/spanning.csv")
        assert plain_df.rdd.getNumPartitions() > 3 and plain_df.count() == 3001
        assert plain_df.tail(1)[0].note == '5" disk' and plain_df.inputFiles()[
            0
        ].endswith("plain.csv")
        assert len(multiline_df.inputFiles()) > 3
        assert sorted(multiline_df.collect()) == [
            *plain_df.head(3000),
            (3000, "0", "two\nlines"),
        ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_parsed_across_split_boundaries(
    spark, tmp_path, monkeypatch, line_end
):
    # Synthetic fields, including some that look like CSV records or are longer than an input split.
    fields = [
        "",
        "a",
        '5" disk',
        '"x,y"',
        '"é\n😀"',
        '"\n"',
        '"""\n"""',
        '"\n\n1,2,3\n"",\r\n"',
    ]
    rng, expected = random.Random(2), []
    for name in ("first", "second"):
        rows = [[f"{name}{n}", *rng.choices(fields, k=2)] for n in range(400)]
        rows[200][1] = '"' + "7,8,9\n" * 700 + '"'
        lines = ["", 'object_id,"long\nname",note', *map(",".join, rows), ""]
        text = line_end.join(lines[: len(lines) - (name == "first")])
        (tmp_path / f"{name}.csv").write_text(text, newline="")
        parsed = list(csv.reader(io.StringIO(text, newline="")))[2:]
        expected += [tuple(field or None for field in row) for row in parsed]
    monkeypatch.setattr(csv_records, "CHUNK_BYTES", 64)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        actual_df = read_csv_table(spark, str(tmp_path))
    assert actual_df.columns == ["object_id", "long\nname", "note", "row_id"]
    assert sorted(row[:3] for row in actual_df.collect()) == sorted(expected)
    assert actual_df.select("row_id").distinct().count() == 800
    (tmp_path / "third.csv").write_text("note,object_id,other\n1,2,3\n")
    with pytest.raises(ValueError, match="headers"):
        read_csv_table(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("strategy", "fill"), [("median", 2.5), ("mean", 4.0), ("most_frequent", 1.0)]
)
def test_preprocessor_pipeline_round_trip(spark, tmp_path, strategy, fill):
    values = [1, 2, 3, 10, None, math.nan, math.inf]
    schema = "name string, label int, a double, empty double, b int"
    train_df = create_local_df(
        spark, [("x", 1, value, None, 7) for value in values], schema
    )
    stages = [
        NumericPreprocessor(strategy=strategy),
        VectorAssembler(inputCols=["a", "b"], outputCol="v"),
    ]
    Pipeline(stages=stages).fit(train_df).save(str(tmp_path / "pipeline"))
    test_df = create_local_df(
        spark, [(5.0, -math.inf, "y")], "empty double, a double, name string"
    )
    result_df = PipelineModel.load(str(tmp_path / "pipeline")).transform(test_df)
    assert result_df.columns == ["name", "a", "b", "v"] and list(
        result_df.first().v
    ) == [fill, 7.0]


def test_fit_preprocessor_saves_training_medians(spark, awkward_dir, tmp_path):
    preparation.fit_preprocessor(spark, awkward_dir, str(tmp_path))
    fill_values = NumericPreprocessorModel.load(
        str(tmp_path / "preprocessor")
    ).getFills()
    medians = preparation_by_hand.medians(preparation_by_hand.labelled(awkward_dir))
    assert list(fill_values.items()) == list(medians.items())


def test_registry_round_trip_and_overwrite(spark, tiny_dir, tmp_path):
    models = read_models(spark, tiny_dir)
    registry = ModelRegistry(spark, str(tmp_path))
    registry.save(
        {"../a b": models.load("adaboost"), "kept": models.load("three_class")}
    )
    registry.save({"../a b": models.load("stacking")}, note="second")
    assert (
        registry.names() == ["../a b", "kept"]
        and registry.metadata("../a b")["note"] == "second"
    )
    batch = ScoringBatch(
        dict(zip(FEATURES, np.random.default_rng(1).lognormal(size=(21, 50)))), 50
    )
    for loaded, name in zip(
        registry.load("../a b", "kept").values(), ("stacking", "three_class")
    ):
        assert np.array_equal(
            batch.probabilities(loaded), batch.probabilities(models.load(name))
        )
    with pytest.raises(ModelLoadError, match="absent"):
        registry.load("absent")


def test_scoring_fails_fast_when_served_model_cannot_be_loaded(
    spark, tiny_dir, tmp_path
):
    models = [
        row
        for row in table(tiny_dir, "saved_models")
        if row["model_name"] != "extra_trees"
    ]
    input_dir = copy_with_replaced_tables(
        tiny_dir, tmp_path / "in", saved_models=models
    )
    with pytest.raises(ModelLoadError, match="stacking"):
        serving.score_single_requests(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_runs_job_with_options(spark, tiny_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        "--data-dir",
        tiny_dir,
        "--per-mission",
        "2",
        "--save-result",
        str(tmp_path / "result"),
    ]
    cli.main(["follow_up_shortlist", *options])
    assert sorted(row["place"] for row in read_parquet_rows(tmp_path / "result")) == [
        1,
        1,
        1,
        2,
        2,
        2,
    ]
    assert "p_confirmed" in capsys.readouterr().out
