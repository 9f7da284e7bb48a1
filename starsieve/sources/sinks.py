"""Table writers. Each overwrites any existing output at the target path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    to_json,
    when,
)

# RFC 4180 quoting, with whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_JSON_OPTIONS = {"ignoreNullFields": "false"}

# monotonically_increasing_id() starts each partition at a multiple of this value.
_IDS_PER_PARTITION = 1 << 33


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows as Parquet and read them back to avoid recomputation downstream."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(rows.columns) if partition_by else stored_df


def write_csv(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_json_lines(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").options(**_JSON_OPTIONS).json(path)


def write_json_lists(
    items_df: DataFrame, key: str, array_name: str, item: Column, path: str
) -> None:
    """Write one JSON line per ``key``, with its items in an array field named ``array_name``.

    ``items_df`` has one row per item with a 1-based ``position`` and the ``list_size``, or one row
    with both set to 0 for an empty list. Each line is written in fragments and never held in a
    single row, so arrays can be any length. ``item`` is evaluated after the shuffle on ``key``.
    """
    is_first_in_file = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    key_json = regexp_replace(to_json(struct(key), _JSON_OPTIONS), r"\}\z", "")
    prefix = concat(
        when(is_first_in_file, "").otherwise("\n"), key_json, lit(f',"{array_name}":[')
    )
    fragment = concat_ws(
        "",
        when(col("position") <= 1, prefix),
        when(col("position") > 0, to_json(item, _JSON_OPTIONS)),
        expr("IF(position = list_size, ']}', ',')"),
    )
    fragments_df = (
        items_df.repartition(key).sortWithinPartitions(key, "position").select(fragment)
    )
    fragments_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        path, lineSep=" "
    )
