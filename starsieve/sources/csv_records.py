"""Read CSV records with multiline quoted cells while keeping the files splittable.

A task cannot tell whether its file split starts inside quotes, so it computes the final quote state
of each *chunk* of lines for both initial states. In well-formed text, quote parity preserves or
flips the state; a stray quote in an unquoted cell makes it independent of the initial state. A
prefix sum over these transitions gives each chunk's actual state, and only records that cross a
chunk boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starsieve.workspace import broadcast_if_small, materialize

CHUNK_BYTES = 1 << 14

# Only a leading quote opens a quoted cell; inside it, a doubled quote is an escaped quote.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,\r\n]*+'
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:{_CELL_PATTERN}[,\r\n])*+{_OPEN_QUOTE_PATTERN}\z"
_RECORD_PATTERN = (
    rf"(?=[^\r\n])(?:{_CELL_PATTERN},)*+(?:{_OPEN_QUOTE_PATTERN}\z|{_CELL_PATTERN})"
)

_CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY file ORDER BY split, chunk_id ROWS UNBOUNDED PRECEDING)"
)


def has_multi_line_cells(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside quotes. The scan stops at the first match."""
    ends_in_quotes = (
        f"""contains(value, '"') AND value RLIKE r'{_ENDS_IN_QUOTES_PATTERN}'"""
    )
    return not spark.read.text(path).filter(ends_in_quotes).isEmpty()


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read chunks of whole lines, with each chunk's final quote state for both initial states."""
    chunk_bytes = CHUNK_BYTES

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_indices = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1) // chunk_bytes
            )
            chunk_keys = np.array(
                [
                    batch["file"].dictionary_encode().indices,
                    batch["split"],
                    chunk_indices,
                ]
            )
            starts = np.flatnonzero(np.diff(chunk_keys, prepend=-1).any(axis=0))
            lines = pa.ListArray.from_arrays([*starts, len(batch)], batch["text"])
            yield batch.take(starts).set_column(0, "text", pc.binary_join(lines, b"\n"))

    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "binary(value) AS text",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
    )
    return (
        lines.mapInArrow(concat_lines, "text binary, file string, split bigint")
        .selectExpr("file", "split", r"make_valid_utf8(string(text)) || '\n' AS text")
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS chunk_id",
            r"text RLIKE r'\S' AS is_filled",
            f"int(text RLIKE r'{_ENDS_IN_QUOTES_PATTERN}') AS from_outside",
            f"""int('"' || text RLIKE r'{_ENDS_IN_QUOTES_PATTERN}') AS from_inside""",
        )
    )


def _find_boundary_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunks that start or end inside quotes, or contain their file's first record."""
    flips_at_last_reset = f"last(IF(from_outside = from_inside, flips - from_outside, NULL), true) {_CUMULATIVE_WINDOW}"
    return (
        chunks.drop("text")
        .selectExpr("*", f"sum(from_outside) {_CUMULATIVE_WINDOW} AS flips")
        .selectExpr(
            "*", f"(flips - nvl({flips_at_last_reset}, 0)) % 2 = 1 AS ends_inside"
        )
        .selectExpr(
            "chunk_id",
            "ends_inside",
            "lag(ends_inside) OVER (PARTITION BY file ORDER BY split, chunk_id) AS starts_inside",
            f"is_filled AND count_if(is_filled) {_CUMULATIVE_WINDOW} = 1 AS opens_file",
        )
        .filter("starts_inside OR ends_inside OR opens_file")
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each non-blank ``record`` with a unique ``record_id`` and an ``is_header`` flag."""
    chunks = materialize(_read_chunks(spark, path))
    boundary_chunks = broadcast_if_small(materialize(_find_boundary_chunks(chunks)))
    fragments_expr = f"""regexp_extract_all(IF(starts_inside, '"', '') || text, r'{_RECORD_PATTERN}', 0)"""
    fragments = (
        chunks.join(boundary_chunks, "chunk_id", "left")
        .fillna(False)
        .selectExpr(
            "*", rf"filter({fragments_expr}, piece -> piece RLIKE r'\S') AS pieces"
        )
        .selectExpr(
            "*", "size(pieces) AS n_pieces", "posexplode(pieces) AS (place, piece)"
        )
        .selectExpr(
            *("file", "split", "chunk_id", "starts_inside", "ends_inside", "place"),
            "starts_inside AND place = 0 AS goes_on",
            "ends_inside AND place = n_pieces - 1 AS breaks_off",
            "opens_file AND place = 0 AS is_header",
            f"chunk_id * {CHUNK_BYTES} + place AS record_id",
            "IF(goes_on, substr(piece, 2), piece) AS record",
        )
    )
    record_window = "OVER (PARTITION BY file ORDER BY split, record_id)"
    reassembled = (
        fragments.filter("(starts_inside OR ends_inside) AND (goes_on OR breaks_off)")
        .selectExpr("*", f"count_if(NOT goes_on) {record_window} AS number")
        .groupBy("file", "number")
        .agg(
            expr("min_by(record_id, goes_on) AS record_id"),
            expr("max(is_header) AS is_header"),
            expr("sort_array(collect_list(struct(split, record_id, record))) AS parts"),
        )
        .selectExpr("record_id", "is_header", "array_join(parts.record, '') AS record")
    )
    return (
        fragments.filter("NOT (goes_on OR breaks_off)")
        .select(reassembled.columns)
        .union(reassembled)
    )
