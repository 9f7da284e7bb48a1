"""Profile raw downloads: file layouts, column roles, depth units and label changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from starsieve.functions.numbers import finite_or_null, to_number
from starsieve.operators import lineage, quantiles
from starsieve.operators.depth import factor_to_ppm, infer_unit_from_median
from starsieve.operators.exports import (
    FILE_ORDER,
    IS_WELL_FORMED,
    source_field_sql,
    split_lines,
)
from starsieve.operators.ordering import with_previous, with_range_buckets, with_rank
from starsieve.operators.unify import MISSING_ID
from starsieve.schema import OBJECT_KEY
from starsieve.workspace import materialize

# The sketch's relative rank error is at most 1 / _MEDIAN_SKETCH_ACCURACY.
_MEDIAN_SKETCH_ACCURACY = 1000


def file_layouts(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each file's header details, line counts and schema drift from the previous file."""
    line_counts = (
        split_lines(lines, headers)
        .groupBy("file_id")
        .agg(
            expr(f"count_if({IS_WELL_FORMED}) AS good_rows"),
            expr(f"count_if(NOT {IS_WELL_FORMED}) AS malformed_lines"),
        )
    )
    valid_headers = headers.filter("names IS NOT NULL").select(
        "mission", *FILE_ORDER, "names"
    )
    schema_changes = with_previous(
        with_range_buckets(valid_headers, ["mission", *FILE_ORDER]),
        ["mission"],
        FILE_ORDER,
        ["names"],
    ).selectExpr(
        "file_id",
        "array_size(array_except(names, previous.names)) AS added_columns",
        "array_size(array_except(previous.names, names)) AS removed_columns",
    )
    return (
        headers.join(line_counts, "file_id", "left")
        .join(schema_changes, "file_id", "left")
        .selectExpr(
            "file_id",
            "mission",
            "header_line",
            "delimiter",
            "array_size(names) AS n_columns",
            "skipped_lines",
            "coalesce(good_rows, 0) AS good_rows",
            "coalesce(malformed_lines, 0) AS malformed_lines",
            "added_columns",
            "removed_columns",
        )
    )


def column_roles(
    lines: DataFrame, headers: DataFrame, column_map: DataFrame
) -> DataFrame:
    """Return each column's lineage role and non-empty count in well-formed rows, per file."""
    columns = headers.selectExpr(
        "file_id", "mission", "posexplode(names) AS (column_no, column_name)"
    )
    non_empty_counts = (
        split_lines(lines, headers)
        .selectExpr(
            "file_id",
            f"posexplode(IF({IS_WELL_FORMED}, raw, NULL)) AS (column_no, field)",
        )
        .groupBy("file_id", "column_no")
        .agg(expr("count_if(field != '') AS filled_cells"))
    )
    return (
        lineage.column_roles(columns, column_map, "file_id")
        .join(non_empty_counts, ["file_id", "column_no"], "left")
        .selectExpr(
            "file_id",
            "column_name",
            "role",
            "targets",
            "category",
            "leak_risk",
            "coalesce(filled_cells, 0) AS filled_cells",
        )
    )


def _find_depth_columns(headers: DataFrame) -> DataFrame:
    source_sql = source_field_sql("names", "depth_ppm")
    return headers.selectExpr("*", f"{source_sql} AS source_column").filter(
        "source_column IS NOT NULL"
    )


def _parse_depths(lines: DataFrame, depth_headers: DataFrame) -> DataFrame:
    """Parse each data line's depth as ``value``; null unless finite and on a well-formed row."""
    return (
        split_lines(lines, depth_headers)
        .selectExpr(
            "file_id",
            f"IF({IS_WELL_FORMED}, {source_field_sql('raw', 'depth_ppm')}, NULL) AS text",
        )
        .selectExpr("file_id", f"{to_number('text')} AS number")
        .selectExpr("file_id", f"{finite_or_null('number')} AS value")
    )


def infer_depth_units(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the exact maximum and median, unit and ppm factor per file with a depth column."""
    depth_headers = _find_depth_columns(headers)
    depths = materialize(_parse_depths(lines, depth_headers)).filter(
        "value IS NOT NULL"
    )
    depth_stats = (
        quantiles.rank_distinct_values(depths, ["file_id"])
        .groupBy("file_id")
        .agg(
            F.sum("n").alias("n_finite"),
            F.max("value").alias("max_depth"),
            quantiles.median().alias("median_depth"),
        )
    )
    return (
        depth_headers.select("file_id", "source_column")
        .join(depth_stats, "file_id", "left")
        .fillna(0, ["n_finite"])
        .withColumn("unit", infer_unit_from_median())
        .withColumn("factor", factor_to_ppm(col("unit")))
    )


def sketched_depth_units(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Infer the unit of each file with finite depths from an approximate median.

    This takes a single pass and needs no sort.
    """
    return (
        _parse_depths(lines, _find_depth_columns(headers))
        .groupBy("file_id")
        .agg(
            count("value").alias("n_finite"),
            F.max("value").alias("max_depth"),
            percentile_approx("value", 0.5, _MEDIAN_SKETCH_ACCURACY).alias(
                "median_depth"
            ),
        )
        .filter("n_finite > 0")
        .withColumn("unit", infer_unit_from_median())
    )


def label_changes(mapped_df: DataFrame) -> DataFrame:
    """Return a row each time an object's label differs from the previous file that labelled it."""
    file_labels = (
        mapped_df.groupBy(*OBJECT_KEY, *FILE_ORDER)
        .agg(
            expr("min_by(label, line_no) FILTER (WHERE label IS NOT NULL) AS new_label")
        )
        .filter(f"IF(object_id = '{MISSING_ID}', NULL, new_label) IS NOT NULL")
    )
    bucketed_df = with_range_buckets(file_labels, [*OBJECT_KEY, *FILE_ORDER])
    changes = with_previous(
        bucketed_df, OBJECT_KEY, FILE_ORDER, ["file_id", "new_label"]
    ).filter("new_label != previous.new_label")
    return with_rank(changes, OBJECT_KEY, FILE_ORDER).selectExpr(
        *OBJECT_KEY,
        "file_id",
        "exported_at",
        "new_label",
        "previous.file_id AS previous_file_id",
        "int(rank) AS change_no",
    )
