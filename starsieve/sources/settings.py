"""Load the three small configuration tables onto the driver for use in building query plans."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from starsieve.schema import FEATURES
from starsieve.sources.tables import read_table
from starsieve.workspace import collect_bounded

# Maps mission -> upper-case disposition term -> label.
LabelTerms = Mapping[str, Mapping[str, int]]


@dataclass(frozen=True)
class ColumnMap:
    """Candidate source columns for each mission and unified column, in priority order."""

    candidates: Mapping[str, Mapping[str, Sequence[str]]]

    def present(self, mission: str, target: str, columns: Collection[str]) -> list[str]:
        candidate_columns = self.candidates.get(mission, {}).get(target, ())
        return [name for name in dict.fromkeys(candidate_columns) if name in columns]

    def chosen(self, mission: str, target: str, columns: Collection[str]) -> str | None:
        return next(iter(self.present(mission, target, columns)), None)


@dataclass(frozen=True)
class FeatureSpec:
    """A feature's form input range and point-scoring rule. A bound of None means unbounded."""

    name: str
    required: bool = False
    form_min: float | None = None
    form_max: float | None = None
    rule_low: float | None = None
    rule_high: float | None = None
    rule_points: int = 0


def _rows(spark: SparkSession, data_dir: str, table_name: str) -> list[dict]:
    return collect_bounded(read_table(spark, data_dir, table_name)).to_pylist()


def read_column_map(spark: SparkSession, data_dir: str) -> ColumnMap:
    candidates: dict[str, dict[str, list[str]]] = {}
    for row in sorted(
        _rows(spark, data_dir, "column_map"), key=lambda row: row["priority"]
    ):
        sources_by_target = candidates.setdefault(row["mission"], {})
        sources_by_target.setdefault(row["target"], []).append(row["source_column"])
    return ColumnMap(candidates)


def read_label_terms(spark: SparkSession, data_dir: str) -> LabelTerms:
    terms: dict[str, dict[str, int]] = {}
    for row in _rows(spark, data_dir, "label_terms"):
        terms.setdefault(row["mission"], {})[row["term"]] = row["label"]
    return terms


def read_feature_specs(spark: SparkSession, data_dir: str) -> list[FeatureSpec]:
    """Return one spec per feature, in ``FEATURES`` order."""
    fields = (
        "required",
        "form_min",
        "form_max",
        "rule_low",
        "rule_high",
        "rule_points",
    )
    specs_by_name = {
        row["target"]: {field: row[field] for field in fields}
        for row in _rows(spark, data_dir, "feature_specs")
    }
    return [FeatureSpec(name, **specs_by_name.get(name, {})) for name in FEATURES]
