"""Frequent phrase extraction using set-oriented mining (SETM; Houtsma and Swami, 1995).

For each phrase length, the sorted relation of candidate occurrences is materialized, its groups are
counted across the corpus, and only occurrences of frequent groups are joined into the next length.

Each Spark row holds a whole block of the relation. A block's pre-aggregated groups are shuffled to
hash buckets by key, and the frequent ones are joined back to the block. A phrase therefore costs
one entry per block regardless of its frequency, nothing is broadcast, and the query plan is the
same at any scale. Keys are words and ids, never hashes, so all counts are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from starsieve.functions.text import quoted
from starsieve.llm.arrays import (
    list_lengths,
    list_values,
    lengths_to_offsets,
    serialize_table,
    splitmix64,
    unpacked,
)
from starsieve.llm.expressions import text_or_empty
from starsieve.llm.phrases.occurrences import (
    PhraseOccurrences,
    extend_occurrences,
    factorize_pairs,
    find_word_occurrences,
)
from starsieve.workspace import (
    materialize,
    release,
    ship_package,
    get_shuffle_partitions,
)

UNDETERMINED_LANGUAGE = "und"

BLOCK_BYTES = 8 << 20
BUCKET_GROUPS = 1 << 20

_BLOCK_SCHEMA = "block bigint, n_groups bigint, occurrences binary, groups binary"

# Each row is a multi-megabyte block, so Parquet must check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def _serialize_block(block: int, relation: PhraseOccurrences) -> dict[str, list]:
    position_deltas = np.diff(relation.position, prepend=0).astype(np.uint32)
    return {
        "block": [block],
        "n_groups": [len(relation.groups)],
        "occurrences": [
            serialize_table(
                pa.table({"step": position_deltas, "phrase": relation.phrase})
            )
        ],
        "groups": [serialize_table(relation.groups)],
    }


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, flushing each as soon as its text reaches ``size`` bytes."""
    pending, remaining_bytes = [], size
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        start = 0
        while (stop := offsets.searchsorted(offsets[start] + remaining_bytes)) <= len(
            batch
        ):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending, remaining_bytes, start = [], size, stop
        pending.append(batch[start:])
        remaining_bytes -= offsets[-1] - offsets[start]
    if remaining_bytes < size:
        yield pa.concat_batches(pending)


def _build_unigram_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_bytes(batches, size):
        relation = find_word_occurrences(batch["lang"], batch["text"])
        totals = relation.groups.group_by("head", use_threads=False).aggregate(
            [("count", "sum")]
        )
        language_counts = list(
            zip(totals["head"].to_pylist(), totals["count_sum"].to_pylist())
        )
        n_words = pa.array([language_counts], pa.map_(pa.string(), pa.int64()))
        yield pa.record_batch(_serialize_block(0, relation) | {"n_words": n_words})


def _collect_lists_by_key(
    name: str, keys: np.ndarray, table: pa.Table
) -> dict[str, pa.Array]:
    """Group rows by key and collect each column's values into a list."""
    order = keys.argsort(kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    offsets, table = pa.array(np.append(starts, len(keys)), pa.int32()), table.take(
        order
    )
    list_columns = (
        pa.ListArray.from_arrays(offsets, column.combine_chunks())
        for column in table.columns
    )
    return {name: pa.array(keys[order[starts]], pa.int64())} | dict(
        zip(table.schema.names, list_columns)
    )


def _partition_groups(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each block's groups by key, keeping their block-local indices."""
    for batch in batches:
        for block, serialized_groups in zip(
            batch["block"], batch["groups"], strict=True
        ):
            groups = unpacked(serialized_groups)
            keys = (groups[name].to_numpy() for name in ("head", "tail"))
            head_hash, tail_hash = (hash_array(key, categorize=False) for key in keys)
            bucket = splitmix64(splitmix64(head_hash) + tail_hash) % n_buckets
            indexed_groups = groups.append_column(
                "phrase", [np.arange(len(groups), dtype=np.int32)]
            )
            columns = _collect_lists_by_key(
                "bucket", bucket.astype(np.min_scalar_type(-n_buckets)), indexed_groups
            )
            yield pa.record_batch(
                {"block": pa.repeat(block, len(columns["bucket"])), **columns}
            )


def _count_bucket_groups(
    n_buckets: int, min_count: int, bucket_rows: pa.Table
) -> pa.Table:
    """Sum the counts in one bucket and return each block's frequent groups with their ids.

    A frequent group's key and count are emitted once, in ``found`` of the first block that has it.
    """
    head, tail = (
        pc.list_flatten(bucket_rows[name]).combine_chunks() for name in ("head", "tail")
    )
    codes, keys = factorize_pairs(head.dictionary_encode(), tail.dictionary_encode())
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, codes, list_values(bucket_rows["count"]).astype(np.int64))
    is_frequent = totals >= min_count
    ids = (is_frequent.cumsum() - 1) * n_buckets + bucket_rows["bucket"][0].as_py()

    frequent_indices = np.flatnonzero(is_frequent[codes])
    codes = codes[frequent_indices]
    bounds = frequent_indices.searchsorted(
        lengths_to_offsets(list_lengths(bucket_rows["count"]))
    )
    # Group codes are assigned in order of first appearance.
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    found = (
        keys.append_column("id", [ids])
        .append_column("count", [totals])
        .take(codes[first_indices])
    )

    def build_list_array(
        offsets: np.ndarray, values: pa.Array | np.ndarray
    ) -> pa.Array:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    columns = {
        "block": bucket_rows["block"],
        "phrase": build_list_array(
            bounds, list_values(bucket_rows["phrase"])[frequent_indices]
        ),
        "id": build_list_array(bounds, ids[codes]),
        "found": build_list_array(
            first_indices.searchsorted(bounds), _to_struct_array(found)
        ),
    }
    return pa.table(columns).filter(np.diff(bounds) > 0)


def _to_struct_array(table: pa.Table) -> pa.Array:
    return pa.StructArray.from_arrays(
        [column.combine_chunks() for column in table], table.schema.names
    )


def _find_frequent_groups(
    blocks: DataFrame, key_type: str, min_count: int
) -> DataFrame:
    n_groups = blocks.agg(F.sum("n_groups")).first()[0] or 0
    n_buckets = max(
        math.ceil(n_groups / BUCKET_GROUPS),
        2 * get_shuffle_partitions(blocks.sparkSession),
    )
    bucketed = blocks.select("block", "groups").mapInArrow(
        partial(_partition_groups, n_buckets),
        f"block bigint, bucket bigint, head array<{key_type}>, tail array<{key_type}>, "
        "count array<int>, phrase array<int>",
    )
    frequent_groups = bucketed.groupBy("bucket").applyInArrow(
        lambda bucket_rows: _count_bucket_groups(n_buckets, min_count, bucket_rows),
        "block bigint, phrase array<int>, id array<bigint>, "
        f"found array<struct<head: {key_type}, tail: {key_type}, id: bigint, count: bigint>>",
    )
    return materialize(frequent_groups, compression="zstd")


def _extend_block(stored: pa.Table, answers: pa.Table) -> pa.Table:
    occurrences = unpacked(stored["occurrences"][0])
    relation = extend_occurrences(
        occurrences["step"].to_numpy().cumsum(dtype=np.int64),
        occurrences["phrase"].to_numpy(),
        list_values(answers["phrase"]),
        pc.list_flatten(answers["id"]).combine_chunks(),
    )
    return pa.table(_serialize_block(stored["block"][0].as_py(), relation))


def _resolve_phrases(found: DataFrame, previous_level: DataFrame | None) -> DataFrame:
    """Resolve frequent groups to phrases by joining their prefix and suffix subphrases."""
    if previous_level is None:
        empty_array = "CAST(array() AS array<bigint>)"
        return found.selectExpr(
            *("id", "count", "head AS lang", "array(tail) AS words"),
            *(
                f"{empty_array} AS {name}"
                for name in ("first_parts", "last_parts", "part_ids")
            ),
        )
    prefixes, suffixes = (
        previous_level.alias(side).hint("merge") for side in ("first", "last")
    )
    return (
        found.alias("own")
        .join(prefixes, expr("own.head = first.id"))
        .join(suffixes, expr("own.tail = last.id"))
        .selectExpr(
            *("own.id", "own.count", "first.lang"),
            "array_prepend(last.words, first.words[0]) AS words",
            "array_append(first.first_parts, first.count) AS first_parts",
            "array_prepend(last.last_parts, last.count) AS last_parts",
            "array(own.head, own.tail) AS part_ids",
        )
    )


def mine_frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    text: str = "text",
    lang: str = "lang",
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent phrases and the total word count ``n`` of each language.

    A phrase is frequent if it occurs at least ``min_count`` times in a language. Each has ``lang``,
    ``words``, ``count``, and an ``id`` that is unique among phrases of the same length. Splitting
    it after word ``k + 1`` gives parts with the counts ``first_parts[k]`` and ``last_parts[k]``.
    ``part_ids`` holds the ids of its prefix and suffix that are one word shorter.
    """
    if min(min_count, max_words) < 1:
        raise ValueError("a phrase must have a word and occur at least once")
    ship_package(docs.sparkSession)
    texts = docs.selectExpr(
        f"coalesce(string({quoted(lang)}), '{UNDETERMINED_LANGUAGE}') AS lang",
        f"{text_or_empty(text)} AS text",
    )
    unigram_blocks = texts.mapInArrow(
        partial(_build_unigram_blocks, BLOCK_BYTES),
        f"{_BLOCK_SCHEMA}, n_words map<string, bigint>",
    )
    numbered_blocks = unigram_blocks.where("n_groups > 0").withColumn(
        "block", monotonically_increasing_id()
    )
    blocks = materialize(numbered_blocks, **_LARGE_ROW_WRITE_OPTIONS)
    by_language = blocks.selectExpr("explode(n_words) AS (lang, n)").groupBy("lang")
    word_totals = materialize(by_language.agg(F.sum("n").alias("n")))
    levels = []
    for length in range(1, max_words + 1):
        current_blocks = blocks
        frequent_groups = _find_frequent_groups(
            current_blocks, "bigint" if levels else "string", min_count
        )
        found = frequent_groups.selectExpr("inline(found)")
        levels.append(
            materialize(_resolve_phrases(found, levels[-1] if levels else None))
        )
        should_extend = length < max_words and not levels[-1].isEmpty()
        if should_extend:
            by_block = current_blocks.select("block", "occurrences").groupBy("block")
            cogrouped = by_block.cogroup(frequent_groups.drop("found").groupBy("block"))
            extended_blocks = cogrouped.applyInArrow(
                _extend_block, _BLOCK_SCHEMA
            ).where("n_groups > 0")
            blocks = materialize(extended_blocks, **_LARGE_ROW_WRITE_OPTIONS)
        release(current_blocks, frequent_groups)
        if not should_extend:
            break
    return reduce(DataFrame.unionByName, levels), word_totals
