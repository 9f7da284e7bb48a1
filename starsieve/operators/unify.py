"""Build the unified table from raw catalogs: map columns, convert values and deduplicate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from starsieve.functions.numbers import to_number
from starsieve.functions.text import nested_literal, quoted, normalize_verdict
from starsieve.operators.depth import (
    convert_depths,
    compute_depth_stats,
    infer_unit_from_stats,
)
from starsieve.operators.reshape import first_per_key
from starsieve.schema import ID_TARGETS, NUMERIC_TARGETS, OBJECT_KEY, SOURCED_TARGETS
from starsieve.sources.settings import ColumnMap, LabelTerms

Catalogs = Mapping[str, DataFrame]

MISSING_ID = "nan"

# Offset in days that converts a mission-specific epoch to a barycentric Julian date.
EPOCH_OFFSETS = {"KEPLER": 2454833.0}


def select_mapped_columns(
    catalog: DataFrame, mission: str, column_map: ColumnMap
) -> DataFrame:
    """Select only the catalog columns that unification reads."""
    columns = catalog.columns
    required = {
        "row_no",
        *(column_map.chosen(mission, target, columns) for target in SOURCED_TARGETS),
    }
    return catalog.selectExpr(*(quoted(name) for name in columns if name in required))


def select_source_columns(
    catalogs: Catalogs, column_map: ColumnMap, row_fallback: bool = False
) -> DataFrame:
    """Union the catalogs' mapped source columns as strings, aliased to their unified names.

    Each target uses one source column for the whole catalog. With ``row_fallback``, the
    candidate columns are instead coalesced per row, in the order they are listed.
    """

    def project_catalog(mission: str, catalog: DataFrame) -> DataFrame:
        columns, select_exprs = catalog.columns, []
        for target in SOURCED_TARGETS:
            candidates = column_map.present(mission, target, columns)
            sources = candidates if row_fallback else candidates[:1]
            cast_exprs = [f"string({quoted(name)})" for name in sources] or [
                "string(NULL)"
            ]
            select_exprs.append(f"coalesce({', '.join(cast_exprs)}) AS {target}")
        return catalog.selectExpr("row_no", *select_exprs).withColumn(
            "mission", lit(mission)
        )

    return reduce(
        DataFrame.unionByName, (project_catalog(*entry) for entry in catalogs.items())
    )


def lookup_label(terms: LabelTerms, mission: Column, term: Column) -> Column:
    """Look up a mission's label for a disposition term, returning null for unmapped terms."""
    return nested_literal(terms, "map<string, map<string, int>>")[mission][term]


def cast_columns(
    source_df: DataFrame, terms: LabelTerms, extra_cols: Sequence[str]
) -> DataFrame:
    """Cast strings to the unified schema, keeping the disposition ``term`` and ``extra_cols``.

    Depths keep their source unit, since it can only be inferred from the whole source.
    """
    epoch_cases = " ".join(
        f"WHEN '{mission}' THEN epoch_bjd_raw + {days}D"
        for mission, days in EPOCH_OFFSETS.items()
    )
    typed_df = (
        source_df.withColumn("term", normalize_verdict("label"))
        .withColumn("label", lookup_label(terms, col("mission"), col("term")))
        .selectExpr(
            "mission",
            *(f"coalesce({name}, '{MISSING_ID}') AS {name}" for name in ID_TARGETS),
            "label",
            *(f"{to_number(name)} AS {name}" for name in NUMERIC_TARGETS),
            "term",
            *extra_cols,
        )
    )
    return typed_df.withColumn(
        "epoch_bjd", expr(f"CASE mission {epoch_cases} ELSE epoch_bjd_raw END")
    )


def map_catalogs(
    catalogs: Catalogs,
    column_map: ColumnMap,
    terms: LabelTerms,
    row_fallback: bool = False,
) -> DataFrame:
    """Map all rows to the unified schema plus ``term`` and ``row_no``, with unconverted depths."""
    return cast_columns(
        select_source_columns(catalogs, column_map, row_fallback), terms, ["row_no"]
    )


def infer_mission_depth_units(depth_stats: DataFrame) -> DataFrame:
    """Infer each mission's depth unit. The result is safe to broadcast: one row per catalog."""
    return broadcast(
        depth_stats.select("mission", infer_unit_from_stats().alias("unit"))
    )


def first_labelled(mapped: DataFrame) -> DataFrame:
    return first_per_key(mapped.filter("label IS NOT NULL"), OBJECT_KEY, ["row_no"])


def deduplicate_and_normalize(
    mapped: DataFrame, keep_unlabelled: bool = False
) -> DataFrame:
    """Deduplicate to the first labelled row per object and convert depths to ppm.

    With ``keep_unlabelled``, an object that has no labelled row keeps its first row.
    """
    if keep_unlabelled:
        deduped_df = first_per_key(mapped, OBJECT_KEY, ["label IS NULL", "row_no"])
    else:
        deduped_df = first_labelled(mapped)
    return convert_depths(
        deduped_df,
        infer_mission_depth_units(compute_depth_stats(mapped, ["mission"])),
        ["mission"],
    )
