"""Test how training rows and state are distributed across partitions."""

from __future__ import annotations

import pickle
from dataclasses import replace

import numpy as np

from starsieve.ml import passes
from starsieve.ml.binning import Binning, Split
from starsieve.ml.codes import FeatureEncoding
from starsieve.ml.passes import PassRunner


def create_binned_rows(spark, n_rows, n_partitions):
    columns = (
        "xxhash64(id) AS key",
        "int(id % 2) AS label",
        "0 AS fold",
        "double(id % 3) AS a",
    )
    binning = Binning(
        n_rows // 2, n_rows // 2, {"a": 1.0}, np.array([[0.5, 1.5, np.inf]])
    )
    df = spark.range(0, n_rows, 1, n_partitions).selectExpr(*columns)
    return df, FeatureEncoding(["a"], {Split(): binning})


def test_large_input_is_balanced_across_cores_and_cached_deserialized(spark):
    n_cores = spark.sparkContext.defaultParallelism
    with PassRunner(
        *create_binned_rows(spark, n_cores * 12_000, n_cores + 1)
    ) as runner:
        sizes = [
            sum(block.n_rows for block in partition if block)
            for partition in runner._blocks.glom().collect()
        ]
        assert runner._blocks.getStorageLevel().deserialized
    assert (
        len(sizes) == n_cores and sum(sizes) == n_cores * 12_000 and max(sizes) < 12_600
    )


def test_partition_count_is_multiple_of_cores_for_very_large_input(spark, monkeypatch):
    monkeypatch.setattr(passes, "MAX_PARTITION_ROWS", 7_000)
    n_cores = spark.sparkContext.defaultParallelism
    with PassRunner(*create_binned_rows(spark, n_cores * 12_000, 1)) as runner:
        assert runner._blocks.getNumPartitions() == 2 * n_cores
