"""Order-preserving packing of documents into training sequences.

Documents are tokenised once and materialized. The packing plan uses only lengths and sentence ends:
a running total partitions the documents into blocks with similar token counts, and each block is
split optimally. Token ids are shuffled only once, in the join with the planned pieces.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    substring_index,
)

from starsieve.functions.text import quoted
from starsieve.llm.arrays import list_lengths, list_values, lengths_to_offsets
from starsieve.llm.expressions import text_or_empty
from starsieve.llm.packing.cuts import CutCosts, find_optimal_cuts
from starsieve.llm.packing.tokens import ID_BYTES, tokenize
from starsieve.operators.ordering import (
    BUCKET_COLUMN,
    running_totals,
    bucket_count,
    with_range_buckets,
)
from starsieve.workspace import materialize, release

_PIECES_SCHEMA = "row long, block long, place long, start long, length long, offset long, filled long"


def get_storage_sort_keys() -> list[Column]:
    """Return sort keys that reproduce file order, or partition order for rows not read from files.

    Part files are sorted numerically, since their names sort incorrectly beyond five digits.
    """
    file_path = input_file_name()
    directory, part_number = (
        regexp_extract(file_path, r"(.*)/(?:part-(\d{1,18}))?", group)
        for group in (1, 2)
    )
    position_keys = input_file_block_start(), monotonically_increasing_id()
    return [
        directory,
        part_number.try_cast("long"),
        substring_index(file_path, "/", -1),
        *position_keys,
    ]


def _cut_block(block: pa.Table, window: int, costs: CutCosts) -> pa.Table:
    block = block.sort_by("size_upto")
    doc_offsets = lengths_to_offsets(block["size"].to_numpy())
    sentence_ends = block["sentence_ends"]
    sentence_offsets = list_values(sentence_ends) + np.repeat(
        doc_offsets[:-1], list_lengths(sentence_ends)
    )
    cuts = find_optimal_cuts(
        *costs.candidates(doc_offsets, sentence_offsets, window), window
    )
    piece_bounds = np.union1d(doc_offsets, cuts)
    piece_starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_offsets, piece_starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, piece_starts, side="right") - 1
    return pa.table(
        {
            "row": block["row"].take(doc_indices),
            "block": block["block"].take(doc_indices),
            "place": piece_starts,
            "start": piece_starts - doc_offsets[doc_indices],
            "length": np.diff(piece_bounds),
            "offset": piece_starts - cuts[sequence_indices],
            "filled": np.diff(cuts)[sequence_indices],
        }
    )


def _plan_sequences(
    tokens: DataFrame, window: int, costs: CutCosts, block_tokens: int
) -> DataFrame:
    """Split each ``row`` of the materialized tokens into pieces with zero-based sequence ids."""

    def split_block(block: pa.Table) -> pa.Table:
        return _cut_block(block, window, costs)

    sort_columns = ["key", "content", "row"]
    sizes = with_range_buckets(
        tokens.select(*sort_columns, "size", "sentence_ends"), sort_columns
    )
    pieces = materialize(
        running_totals(sizes, [], sort_columns, ["size"])
        .withColumn("block", expr(f"(size_upto - size) div {block_tokens}"))
        .select("block", "row", "size", "size_upto", "sentence_ends")
        .groupBy("block")
        .applyInArrow(split_block, _PIECES_SCHEMA)
    )
    release(sizes)
    n_blocks = pieces.selectExpr("coalesce(max(block), 0) + 1").first()[0]
    bucketed = pieces.selectExpr(
        "*",
        "bigint(offset = 0) AS opens",
        f"block div {math.ceil(n_blocks / bucket_count(pieces))} AS {BUCKET_COLUMN}",
    )
    numbered = running_totals(bucketed, [], ["block", "place"], ["opens"])
    return numbered.withColumn("sequence_id", expr("opens_upto - 1"))


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    order_by: Sequence[str | Column] = (),
    costs: CutCosts = CutCosts(),
    block_windows: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents, ordered by ``order_by`` and then by id, into sequences of ``window`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, and every token belongs to
    exactly one piece. Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the
    document's ``doc_tokens``, ``sequence_id`` and ``offset``, ``token_bytes`` (little-endian uint32
    ids), and the ``padding`` that follows the piece. A sequence is padded to ``window`` unless its
    length is a power of two. Cuts are optimal within each block of about ``block_windows``
    sequences, and do not depend on partitioning.

    Null or empty text is encoded as just ``end_id``, and long text spans as many sequences as
    needed. Every row is packed, including duplicates and rows with a null id. Nulls sort first, and
    ties are broken by content hash. Other columns are ignored, and empty input yields no pieces.
    """
    doc_id = col(quoted(id_column))
    sort_keys = [
        *(col(key) if isinstance(key, str) else key for key in order_by),
        doc_id,
    ]
    texts = docs.select(
        doc_id.alias("doc_id"),
        struct(*(key.alias(f"key_{i}") for i, key in enumerate(sort_keys))).alias(
            "key"
        ),
        expr(text_or_empty(text_column)).alias("text"),
    )
    tokens = materialize(
        tokenize(texts, tokenizer_file, end_id).selectExpr(
            "*",
            "monotonically_increasing_id() AS row",
            "xxhash64(token_bytes) AS content",
            f"length(token_bytes) div {ID_BYTES} AS size",
        ),
        compression="zstd",
    )
    pieces = _plan_sequences(tokens, window, costs, block_windows * window)
    return tokens.join(pieces.hint("shuffle_hash"), "row").selectExpr(
        "doc_id",
        "start",
        "length",
        "size AS doc_tokens",
        "sequence_id",
        "offset",
        f"substring(token_bytes, start * {ID_BYTES} + 1, length * {ID_BYTES}) AS token_bytes",
        f"IF(offset + length = filled AND bit_count(filled) > 1, {window} - filled, 0) AS padding",
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Concatenate the pieces from ``pack_sequences`` into one training row per sequence.

    Each ``sequence_id`` has ``token_bytes``, padded with ``pad_id`` after the first ``n_tokens``
    ids, and the ``doc_ids`` and ``offsets`` of its pieces, which can be used to mask cross-document
    attention. An aggregation group never exceeds one window. Empty input yields no sequences.
    """
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    return (
        pieces.groupBy("sequence_id")
        .agg(
            expr("listagg(token_bytes) WITHIN GROUP (ORDER BY offset) AS content"),
            expr("sort_array(collect_list(struct(offset, doc_id))) AS starts"),
            expr("sum(length) AS n_tokens"),
            expr("int(sum(padding)) AS padding"),
        )
        .selectExpr(
            "sequence_id",
            f"concat(content, unhex(repeat('{pad_hex}', padding))) AS token_bytes",
            "n_tokens",
            "starts.doc_id AS doc_ids",
            "starts.offset AS offsets",
        )
    )
