"""Parse raw CSV downloads, given as one row per line, and map them to the unified schema.

Each file has its own header, delimiter and depth unit. This metadata is joined back to the lines
on file and *part* (a block of consecutive lines), so a very large file spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, isnotnull, when

from starsieve.functions.csv_lines import (
    IS_BLANK_OR_COMMENT,
    detect_delimiter,
    split_fields,
)
from starsieve.functions.numbers import disable_codegen
from starsieve.functions.text import nested_literal
from starsieve.operators.depth import (
    convert_depths,
    compute_depth_stats,
    infer_unit_from_stats,
)
from starsieve.operators.reshape import first_per_key
from starsieve.operators.unify import cast_columns
from starsieve.schema import (
    ID_TARGETS,
    NUMERIC_TARGETS,
    OBJECT_KEY,
    SOURCED_TARGETS,
    UNIFIED_COLUMNS,
)
from starsieve.sources.settings import ColumnMap, LabelTerms
from starsieve.workspace import broadcast_if_small

FILE_ORDER = ("exported_at", "file_id")
IS_WELL_FORMED = "verdict IN ('ok', 'short')"

LINES_PER_PART = 20_000
_MAX_PARTS = 10_000
_FILE_PART_KEYS = ("file_id", "part")


def _with_part(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*", f"pmod(line_no DIV {LINES_PER_PART}, {_MAX_PARTS}) AS part"
    )


def find_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file, with its ``header_line``, ``delimiter`` and column ``names``.

    The header is the first line that is neither blank nor a comment; without one, these are null.
    Downstream operators read the result more than once, so it should be persisted or cached.
    """
    files = (
        _with_part(lines)
        .groupBy("file_id", "mission", "exported_at")
        .agg(
            expr(
                f"min(struct(line_no, line)) FILTER (WHERE NOT {IS_BLANK_OR_COMMENT}) AS header"
            ),
            expr(f"count_if({IS_BLANK_OR_COMMENT}) AS skipped_lines"),
            expr("collect_set(part) AS parts"),
        )
    )
    return (
        files.withColumn(
            "delimiter", when(isnotnull("header"), detect_delimiter("header.line"))
        )
        .withColumn("names", split_fields("header.line", "delimiter"))
        .selectExpr("* EXCEPT (header)", "header.line_no AS header_line")
    )


def resolve_columns(headers: DataFrame, column_map: ColumnMap) -> DataFrame:
    """Add ``chosen``: for each sourced target, the index of its column in the header, or null."""
    candidates = nested_literal(
        {
            mission: [list(targets.get(target, ())) for target in SOURCED_TARGETS]
            for mission, targets in column_map.candidates.items()
        },
        "map<string, array<array<string>>>",
    )
    first_match = "get(filter(listed, name -> array_contains(names, name)), 0)"
    return headers.withColumn("candidates", candidates[col("mission")]).selectExpr(
        "* EXCEPT (candidates)",
        f"transform(candidates, listed -> int(array_position(names, {first_match})) - 1) AS chosen",
    )


def source_field_sql(array: str, target: str) -> str:
    """Return SQL that selects a target's source field from a header or record array."""
    return f"get({array}, get(chosen, {SOURCED_TARGETS.index(target)}))"


def split_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split each data line into ``raw`` fields and record its parse status in ``verdict``."""
    part_headers = headers.filter("header_line IS NOT NULL").selectExpr(
        "file_id",
        "explode(parts) AS part",
        "header_line",
        "delimiter",
        "coalesce(array_size(names), 0) AS n_columns",
        *(name for name in headers.columns if name == "chosen"),
    )
    return (
        _with_part(lines.filter(f"NOT {IS_BLANK_OR_COMMENT}"))
        .join(broadcast_if_small(part_headers), list(_FILE_PART_KEYS))
        .filter("line_no > header_line")
        .withColumn("raw", split_fields("line", "delimiter"))
        .selectExpr(
            "*",
            """
            CASE
                WHEN raw IS NULL THEN 'broken_quote'
                WHEN size(raw) > n_columns THEN 'too_many_fields'
                WHEN size(raw) < n_columns THEN 'short'
                ELSE 'ok'
            END AS verdict
            """,
        )
    )


def parse_records(split_df: DataFrame) -> DataFrame:
    """Return each data line's ``fields``, one per header column, or its text if it is malformed."""
    padded_sql = "concat(raw, array_repeat('', n_columns - size(raw)))"
    return split_df.selectExpr(
        "file_id",
        "line_no",
        "verdict",
        f"IF({IS_WELL_FORMED}, transform({padded_sql}, field -> nullif(field, '')), NULL) AS fields",
        f"IF({IS_WELL_FORMED}, NULL, line) AS line",
    )


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(f"NOT {IS_WELL_FORMED}").select(
        "file_id", "line_no", "line", "verdict"
    )


def map_downloads(
    lines: DataFrame, headers: DataFrame, column_map: ColumnMap, terms: LabelTerms
) -> DataFrame:
    """Map every data line to the unified schema, leaving depths unconverted.

    A malformed line has no values and no label, and keeps its text in ``line``.
    """
    split_df = split_lines(lines, resolve_columns(headers, column_map))
    metadata_columns = ("file_id", "part", "line_no", "exported_at", "verdict")
    projected_df = split_df.withColumn(
        "raw", expr(f"IF({IS_WELL_FORMED}, raw, NULL)")
    ).selectExpr(
        "mission",
        *metadata_columns,
        f"{disable_codegen(f'IF({IS_WELL_FORMED}, NULL, line)')} AS line",
        *(
            f"nullif({source_field_sql('raw', name)}, '') AS {name}"
            for name in ID_TARGETS
        ),
        *(
            f"{source_field_sql('raw', name)} AS {name}"
            for name in ("label", *NUMERIC_TARGETS)
        ),
    )
    return cast_columns(projected_df, terms, [*metadata_columns, "line"])


def _filter_labelled(mapped_df: DataFrame) -> DataFrame:
    return mapped_df.filter("label IS NOT NULL").selectExpr(
        *UNIFIED_COLUMNS, *FILE_ORDER, "part", "line_no"
    )


def _convert_depths_to_ppm(df: DataFrame, mapped_df: DataFrame) -> DataFrame:
    """Convert depths in ``df`` to ppm, inferring each file's unit from all of its mapped rows."""
    depth_stats = compute_depth_stats(
        mapped_df, ["file_id"], collect_set("part").alias("parts")
    )
    units = depth_stats.select(
        "file_id", explode("parts").alias("part"), infer_unit_from_stats().alias("unit")
    )
    return convert_depths(df, units.filter("unit != 'ppm'"), _FILE_PART_KEYS).drop(
        "part"
    )


def first_record_per_object(mapped_df: DataFrame) -> DataFrame:
    """Deduplicate to the first labelled row per object across all files, with depths in ppm."""
    return _convert_depths_to_ppm(
        first_per_key(
            _filter_labelled(mapped_df), OBJECT_KEY, [*FILE_ORDER, "line_no"]
        ),
        mapped_df,
    )


def first_record_per_file_object(mapped_df: DataFrame) -> DataFrame:
    """Deduplicate to the first labelled row per file and object, with depths in ppm."""
    return _convert_depths_to_ppm(
        first_per_key(
            _filter_labelled(mapped_df), [*OBJECT_KEY, "file_id"], ["line_no"]
        ),
        mapped_df,
    )
