"""Read a folder of raw CSV downloads as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    lower,
    raise_error,
    regexp_extract,
)

from starsieve.functions.text import nested_literal
from starsieve.schema import MISSIONS
from starsieve.workspace import broadcast_if_small, materialize

# Aliases for each mission: its lowercase name and its table name in the public archive.
MISSION_ALIASES = {
    **{mission.lower(): mission for mission in MISSIONS},
    "cumulative": "KEPLER",
    "k2pandc": "K2",
    "toi": "TESS",
}
_MISSION_FILE_PATTERN = rf"/({'|'.join(MISSION_ALIASES)})(?![a-z0-9/])[^/]*\z"
_MISSION_FOLDER_PATTERN = rf"/({'|'.join(MISSION_ALIASES)})/[^/]+\z"


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files under a folder into the ``export_lines`` schema.

    The mission is inferred from the file name prefix (``tess_2025.csv``) or the parent folder
    name (``TESS/june.csv``). ``exported_at`` is the file's modification time, and ``file_id`` is
    a hash of its path and that time. Large files are read in splits; line numbers are offset by
    the line counts of the preceding splits.
    """
    lines = materialize(
        spark.read.text(folder, recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_modification_time AS exported_at",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            r"regexp_replace(value, r'\A\x{FEFF}', '') AS line",
        )
    )
    mission_by_alias = nested_literal(MISSION_ALIASES, "map<string, string>")
    mission = coalesce(
        mission_by_alias[regexp_extract(lower("path"), _MISSION_FILE_PATTERN, 1)],
        mission_by_alias[regexp_extract(lower("path"), _MISSION_FOLDER_PATTERN, 1)],
        raise_error(concat(lit("no mission is named in "), "path")),
    )
    split_offsets = (
        lines.groupBy("path", "split")
        .agg(expr("min(serial) AS first"), expr("count(*) AS n"))
        .select(
            "path",
            "split",
            mission.alias("mission"),
            expr(
                "sum(n) OVER (PARTITION BY path ORDER BY split) - n - first + 1 AS shift"
            ),
        )
    )
    return lines.join(
        broadcast_if_small(materialize(split_offsets)), ["path", "split"]
    ).selectExpr(
        "shiftrightunsigned(xxhash64(path, exported_at), 1) AS file_id",
        "serial + shift AS line_no",
        "mission",
        "exported_at",
        "line",
    )
