"""Helpers for reading and writing test tables without Spark, and for comparing rows."""

from __future__ import annotations

import json
import math
import shutil
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starsieve.sources.tables import CATALOG_TABLES, SCHEMAS

TABLES = (*CATALOG_TABLES.values(), *SCHEMAS)
SETTINGS_TABLES = ("column_map", "label_terms", "feature_specs", "saved_models")


@cache
def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def copy_with_replaced_tables(
    base_dir: str, folder: Path | str, **overrides: Iterable[dict]
) -> str:
    """Copy the tables from `base_dir` to `folder`, replacing the rows of those in `overrides`."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        source = f"{base_dir}/{name}.parquet"
        target = f"{folder}/{name}.parquet"
        if name in overrides:
            arrow_table = pa.Table.from_pylist(
                list(overrides[name]), pq.read_schema(source)
            )
            pq.write_table(arrow_table, target)
        else:
            shutil.copyfile(source, target)
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_parquet_rows(path: Path | str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def read_json_lines(folder: Path) -> list[dict]:
    parts = folder.glob("part-*")
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def _values_match(actual: object, expected: object) -> bool:
    if callable(expected):
        return expected(actual)
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: Iterable[dict], expected: Iterable[dict], key: Sequence[str]
) -> None:
    """Assert that rows match by key, comparing floats with a relative tolerance of 1e-9.

    An expected value may be a predicate.
    """

    def index_by_key(rows: Iterable[dict]) -> dict[tuple, dict]:
        rows = list(rows)
        rows_by_key = {tuple(row[name] for name in key): row for row in rows}
        assert len(rows_by_key) == len(rows), "a key occurs twice"
        return rows_by_key

    actual_rows = index_by_key(actual)
    expected_rows = index_by_key(expected)
    assert not actual_rows.keys() - expected_rows.keys(), "unexpected rows"
    assert not expected_rows.keys() - actual_rows.keys(), "missing rows"
    for row_key, expected_row in expected_rows.items():
        row = actual_rows[row_key]
        assert (
            row.keys() == expected_row.keys()
        ), f"columns {list(row)} instead of {list(expected_row)}"
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"{row_key} has, as (actual, expected): {mismatches}"
