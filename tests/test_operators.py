"""Operator unit tests covering boundary values, random text, and groups that span many buckets."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, randn

from starsieve import workspace
from starsieve.functions import verdicts
from starsieve.functions.csv_lines import split_fields
from starsieve.functions.numbers import to_number
from starsieve.operators import curve_sketch, curves, depth, folds, metrics, ordering
from starsieve.operators import exports as export_operators
from starsieve.operators.cleaning import fit_recipe
from starsieve.operators.correlation import correlation_matrix
from starsieve.operators.unify import map_catalogs
from starsieve.plans import exports, preparation
from starsieve.plans.catalogs import load_unified_catalogs
from starsieve.plans.preparation import labelled_rows
from starsieve.schema import FEATURES
from starsieve.sources.settings import ColumnMap
from starsieve.workspace import create_local_df
from tests.brute_force import basics, catalogs
from tests.brute_force import exports as exports_by_hand
from tests.helpers import assert_same_rows, rows_of, settings


def test_to_number_matches_reference_on_random_text(spark):
    rng = random.Random(5)
    tokens = [*"0123.+-eE \tdfx_,", "inf", "INFINITY", "nan", " ", "\n", "9" * 20]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(30_000)}
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    parsed = dict(df.selectExpr("text", to_number("text")).collect())
    assert parsed == {text: basics.number(text) for text in texts}


@pytest.mark.parametrize(("mark", "name"), exports_by_hand.DELIMITERS.items())
def test_split_fields_matches_reference_on_short_and_long_lines(spark, mark, name):
    lines = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product(f'" #{mark}', repeat=size)
    ]
    lines.append(mark.join(['"' + 'a""' * 20_000 + '"', *['"b"'] * 20_000]))
    fields_df = (
        create_local_df(
            spark, [(line, name) for line in lines], "line string, delimiter string"
        )
        .withColumn("raw", split_fields("line", "delimiter"))
        .selectExpr("line", "transform(raw, field -> nullif(field, ''))")
    )
    assert dict(fields_df.collect()) == {
        line: exports_by_hand.split_line(line, mark) for line in lines
    }


def test_merged_depth_stats_infer_same_unit_as_exact_median(spark):
    values = [
        -1.0,
        0.1,
        0.2,
        0.3,
        0.31,
        1.0,
        9.0,
        10.0,
        11.0,
        100.0,
        101.0,
        math.inf,
        math.nan,
    ]
    groups = [
        group for size in (1, 2, 3, 4) for group in itertools.combinations(values, size)
    ]
    rows = [
        (group_id, i % 2, value)
        for group_id, group in enumerate(groups)
        for i, value in enumerate(group)
    ]
    stats_df = depth.compute_depth_stats(
        create_local_df(spark, rows, "id int, part int, depth_ppm double"),
        ["id", "part"],
    )
    units_df = depth.merge_depth_stats(stats_df, ["id"]).select(
        "id", depth.infer_unit_from_stats()
    )
    assert dict(units_df.collect()) == {
        n: catalogs.infer_depth_unit(basics.filter_finite(g))[0]
        for n, g in enumerate(groups)
    }


def test_approx_depth_units_match_reference_within_tolerance(spark, data_dir):
    actual = {
        row["file_id"]: row
        for row in rows_of(exports.approx_depth_units(spark, data_dir))
    }
    depths_by_file = {
        file_id: np.array(values)
        for file_id, _, values in exports_by_hand.iter_depths_by_file(data_dir)
        if values
    }
    assert actual.keys() == depths_by_file.keys()
    for file_id, depths in depths_by_file.items():
        row, median = actual[file_id], actual[file_id]["median_depth"]
        assert (row["n_finite"], row["max_depth"]) == (len(depths), depths.max())
        assert max((depths < median).mean(), (depths > median).mean()) <= 0.51
        assert (
            row["unit"] == catalogs.infer_depth_unit([median, median, depths.max()])[0]
        )


def test_unifies_multipart_files_with_headers_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(export_operators, "LINES_PER_PART", 3)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 0)
    unified = rows_of(exports.unify_export_files(spark, awkward_dir))
    assert_same_rows(
        unified,
        exports_by_hand.unify_export_files(awkward_dir),
        ["mission", "object_id"],
    )


def test_null_value_falls_back_to_alias_only_with_row_fallback(spark):
    raw_dfs = {
        "K2": create_local_df(
            spark, [(1, None, "fp")], "row_no bigint, `first.try` string, second string"
        )
    }
    column_map = ColumnMap({"K2": {"label": ["absent", "first.try", "second"]}})
    terms = {"K2": {"FP": 0}}
    assert map_catalogs(raw_dfs, column_map, terms).first().label is None
    assert (
        map_catalogs(raw_dfs, column_map, terms, row_fallback=True).first().label == 0
    )


def test_collect_bounded_raises_above_row_limit(spark):
    assert workspace.collect_bounded(spark.range(3), 3).num_rows == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        workspace.collect_bounded(spark.range(3), 2)


def test_new_shared_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_shared_path(mock_spark, "scratch")


def test_unification_prunes_unused_columns(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = (
            load_unified_catalogs(spark, tiny_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert "ReadSchema: struct<koi_depth:string>" in plan
    assert "koi_period" in plan and "_err1" not in plan and "refname" not in plan


def test_bucketed_windows_match_native_windows(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 7) AS key", "id % 2 AS tied", "id"
    )
    window = "OVER (PARTITION BY key ORDER BY tied, id)"
    expected = df.selectExpr(
        "id", f"row_number() {window} AS rank", f"lag(id) {window} AS before"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        bucketed_df = ordering.with_range_buckets(df, ["key", "tied", "id"])
    assert (
        bucketed_df.filter("key IS NULL")
        .select(ordering.BUCKET_COLUMN)
        .distinct()
        .count()
        > 2
    )
    ranked_df = ordering.with_rank(bucketed_df, ["key"], ["tied", "id"])
    result = ordering.with_previous(ranked_df, ["key"], ["tied", "id"], ["id"])
    assert_same_rows(
        rows_of(result.selectExpr("id", "rank", "previous.id AS before")),
        rows_of(expected),
        ["id"],
    )


def test_value_bucketizer_splits_skewed_group_and_keeps_small_groups_intact(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 1000) AS run",
        "IF(id % 3 = 0, 0.5D + id * 1e-13, id) AS score",
    )
    bucketed_df = df.transform(ordering.make_value_bucketizer(df, ["run"], "score"))
    sizes = [
        row["count"]
        for row in bucketed_df.groupBy("run", ordering.BUCKET_COLUMN).count().collect()
    ]
    assert max(sizes) <= 2 * 60_000 / ordering.bucket_count(df) and len(sizes) < 2000


def test_folds_are_balanced_shuffled_and_deterministic(spark, sample_dir):
    assignments = rows_of(
        preparation.stratified_folds(spark, sample_dir).orderBy("row_id")
    )
    for _, class_rows in basics.group_rows_by(assignments, "label"):
        sizes = Counter(row["fold"] for row in class_rows)
        assert (
            set(sizes) == set(range(10))
            and max(sizes.values()) - min(sizes.values()) <= 1
        )
        steps = Counter(
            (b["fold"] - a["fold"]) % 10 for a, b in itertools.pairwise(class_rows)
        )
        assert max(steps.values()) < 0.15 * len(class_rows)

    df = labelled_rows(spark, sample_dir).select("row_id", "label").repartition(5)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            rows_of(folds.assign_shuffled_folds(df, 10)), assignments, ["row_id"]
        )
    reseeded = rows_of(folds.assign_shuffled_folds(df, 10, seed=43).orderBy("row_id"))
    assert np.mean([a == b for a, b in zip(assignments, reseeded, strict=True)]) < 0.15


def test_correlation_is_shift_invariant_and_null_for_constant_columns(spark):
    rows = [
        (1, 2, 0.1),
        (2, 1, 0.1),
        (None, 5, 0.1),
        (4, 9, 0.1),
        (math.inf, 0, 0.1),
    ] * 7
    df = create_local_df(spark, rows, "a double, b double, c double").selectExpr(
        "*", "a + 1e14 AS far"
    )
    actual = {
        (row[0], row[1]): row.correlation
        for row in correlation_matrix(df, df.columns).collect()
    }
    assert (
        actual["a", "b"] == pytest.approx(0.901127, abs=1e-6)
        and actual["b", "c"] is None
    )
    assert actual["b", "far"] == pytest.approx(actual["a", "b"], rel=1e-12)


def test_pairwise_correlations_match_numpy_for_200_columns_with_missing_values(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(200, 600)) + rng.normal(size=600) * rng.normal(
        size=(200, 1)
    )
    values[rng.random(values.shape) < rng.random((200, 1))] = np.nan
    values[1] += 1e12
    # Add columns that are constant or small only where column 0 is present, and an all-NaN column.
    values[2] = np.where(np.isnan(values[0]), rng.normal(size=600), 0.1)
    values[3] = np.where(np.isnan(values[0]), 1e13, values[3])
    values[4], values[5, ::3] = np.nan, np.inf
    schema = ", ".join(f"`c.{i}` double" for i in range(200))
    df = create_local_df(spark, values.T.tolist(), schema).repartition(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        actual = correlation_matrix(df, df.columns).collect()
    assert len(actual) == 200 * 199 // 2
    for col_a, col_b, n_pairs, correlation in actual:
        pair = values[[int(col_a[2:]), int(col_b[2:])]]
        pair = pair[:, np.isfinite(pair).all(axis=0)]
        pair -= pair[:, :1]
        expected = np.corrcoef(pair)[0, 1] if pair.any(axis=1).all() else None
        assert (n_pairs, correlation) == (
            pair.shape[1],
            pytest.approx(expected, abs=1e-9),
        )


def test_cleaning_drops_sparse_constant_and_duplicate_features(spark):
    exprs = dict.fromkeys(FEATURES, "NULL") | {
        "period_d": "id",
        "dur_h": "id",
        "depth_ppm": "99 - id",
        "impact": "IF(id < 50, 0.1, NULL)",
        "ror": "IF(id < 4, id, NULL)",
        "prad_re": "IF(id < 5, id, NULL)",
    }
    features = (f"double({expr}) AS {name}" for name, expr in exprs.items())
    recipe = fit_recipe(
        spark.range(100).selectExpr("'K2' mission", "id object_id", *features)
    )
    assert list(recipe.kept) == ["period_d", "depth_ppm", "prad_re"]
    assert (recipe.dropped["dur_h"], recipe.dropped["impact"]) == (
        "copy of period_d",
        "constant",
    )


def test_cleaning_computes_feature_stats_after_imputation(spark):
    exprs = dict.fromkeys(FEATURES, "NULL") | {
        "dur_h": "IF(id < 90, IF(id < 30, id, 50), IF(id < 95, double('inf'), NULL))",
        "depth_ppm": "IF(id < 30, 29 - id, 50)",
        "impact": "IF(id < 30, id, 50)",
    }
    features = (f"double({expr}) AS {name}" for name, expr in exprs.items())
    recipe = fit_recipe(
        spark.range(100).selectExpr("'K2' mission", "id object_id", *features)
    )
    imputed = [*range(30), *[50] * 70]
    expected = {
        "fill": 50,
        "mean": statistics.mean(imputed),
        "scale": statistics.pstdev(imputed),
    }
    assert recipe.kept == dict.fromkeys(["dur_h", "depth_ppm"], pytest.approx(expected))
    assert recipe.dropped["impact"] == "copy of dur_h"


def test_auc_matches_worked_example(spark):
    pairs = [(0.9, 1), (0.9, 0), (0.8, 1), (0.7, 0), (0.6, 1), (0.6, 0), (0.2, 0)]
    auc = curves.compute_auc(
        create_local_df(spark, pairs, "score double, label int"), []
    ).first()
    assert (auc.n_points, auc.roc_auc, auc.pr_auc) == pytest.approx((5, 2 / 3, 11 / 18))


def test_report_matches_confusion_counts_and_omits_auc_without_scores(spark):
    counts = [(0, 0, 5355), (0, 1, 830), (1, 0, 435), (1, 1, 10641)]
    df = create_local_df(spark, counts, "label int, predicted int, n int").selectExpr(
        "*", "explode(sequence(1, n))", "'Boosted' AS title", "double(NULL) AS score"
    )
    assert metrics.classification_metrics(df, ["title"]).selectExpr(
        metrics.report_lines_sql("title", "10")
    ).first()[0] == [
        "Boosted OOF metrics (StratifiedKFold, K=10)",
        "Accuracy: 0.9267",
        "Precision: 0.9276",
        "Recall: 0.9607",
        "F1 Score: 0.9439",
        "Confusion Matrix [TN, FP, FN, TP]: [5355, 830, 435, 10641]",
        "Positives: 11076  Negatives: 6185",
    ]


def test_approx_auc_stays_within_error_bounds_on_large_edge_case_runs(spark):
    scenarios = {
        "plain": ("id % 2 = 0", "noise + label"),
        "crowded": ("id % 2 = 0", "0.5D + 1e-9 * (noise + label)"),
        "tied": ("id % 2 = 0", "round(noise + label)"),
        "uneven": ("id % 11 = 0", "noise + 3 * label"),
        "few_negatives": ("id % 9000 > 0", "noise + label"),
        "rare": ("id % 40 = 0", "noise + 2 * label"),
        "few_positives": ("id % 9000 = 0", "noise + 4 * label"),
    }
    when_clauses = {
        i: " ".join(f"WHEN '{n}' THEN {s[i]}" for n, s in scenarios.items())
        for i in (0, 1)
    }
    df = (
        spark.range(120_000)
        .select(
            "id", randn(1).alias("noise"), explode(lit(list(scenarios))).alias("run")
        )
        .selectExpr("*", f"int(CASE run {when_clauses[0]} END) AS label")
        .selectExpr("*", f"CASE run {when_clauses[1]} END AS score")
    )
    exact_by_run = {row.run: row for row in curves.compute_auc(df, ["run"]).collect()}
    for row in curve_sketch.approx_auc(df, ["run"]).collect():
        expected = exact_by_run.pop(row.run)
        assert (row.positives, row.negatives) == (
            expected.positives,
            expected.negatives,
        )
        assert row.roc_auc == pytest.approx(expected.roc_auc, abs=0.002)
        assert row.pr_auc == pytest.approx(expected.pr_auc, abs=0.005)
    assert not exact_by_run


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (verdicts.classify_probability("0.5D"), "False Positive"),
        (verdicts.classify_with_threshold("0.65D"), "Uncertain"),
        (verdicts.classify_with_threshold("0.25D", 75), "False Positive"),
        (verdicts.argmax_class("array(0.2, 0.4, 0.4)", 3), "Candidate"),
        (verdicts.argmax_class("array(0.1, 0.1, 0.1, 0.7)", 4), "Class_3"),
        (
            verdicts.build_explanation("'Confirmed'", "80"),
            "Moderate confidence in this classification.",
        ),
        (
            verdicts.build_explanation("'Candidate'", "80.1"),
            "High confidence in this classification.",
        ),
        (
            verdicts.build_explanation("'Confirmed'", "60"),
            "additional data may be helpful.",
        ),
    ],
    ids=itertools.count(),
)
def test_verdicts_at_boundary_values(spark, expression, expected):
    assert spark.sql(f"SELECT {expression}").first()[0].endswith(expected)
