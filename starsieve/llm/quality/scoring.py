"""Score texts against a sharded model, using the same plan for any model or corpus size.

The model is never broadcast. Texts are compressed and hash-partitioned into single-language
*blocks*. Each block sends its distinct n-grams to the model shards as packed arrays, receives their
costs, and sums them locally per text. Block assignment is hash-based, so task retries are
deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsieve.llm.arrays import (
    factorize,
    list_values,
    lengths_to_offsets,
    serialize_table,
    iter_text_chunks,
    to_list_array,
    unpacked,
)
from starsieve.llm.quality.counts import COUNT_COLUMNS, compute_text_counts
from starsieve.llm.quality.kneser_ney import (
    CHUNK_BYTES,
    COST_UNIT,
    SortedArrayShard,
    KneserNeyModel,
    extract_byte_ngrams,
    ngram_shard_ids,
)
from starsieve.workspace import broadcast_if_small, materialize, ship_package

BLOCK_BYTES = 24 << 20

_BLOCK_KEYS = ("language", "block")


def _compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each batch's rows by block and serialize each group into one compressed value."""
    for batch in batches:
        keys, group_ids = np.unique(
            [batch[name] for name in _BLOCK_KEYS], axis=1, return_inverse=True
        )
        rows = (
            pa.table(batch)
            .drop_columns(_BLOCK_KEYS)
            .take(group_ids.argsort(kind="stable"))
        )
        offsets = lengths_to_offsets(np.bincount(group_ids))
        payloads = [
            serialize_table(rows[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]
        yield pa.record_batch(
            [*keys, pa.array(payloads, pa.binary())], [*_BLOCK_KEYS, "rows"]
        )


def _rows(block: pa.Table) -> pa.Table:
    return pa.concat_tables(map(unpacked, block["rows"]))


def _iter_text_chunks(rows: pa.Table) -> Iterator[pa.Array]:
    return iter_text_chunks(rows["text"].combine_chunks(), CHUNK_BYTES)


def _build_ngram_queries(order: int, n_shards: int, block: pa.Table) -> pa.Table:
    """Group a block's sorted, distinct n-grams into one query row per target shard."""
    chunk_grams = [
        factorize(extract_byte_ngrams(chunk, order)[0])[0]
        for chunk in _iter_text_chunks(_rows(block))
    ]
    grams = np.sort(factorize(np.concatenate(chunk_grams))[0])
    shard_ids = ngram_shard_ids(block["language"][0].as_py(), grams, n_shards)
    target_shards, sizes = np.unique(shard_ids, return_counts=True)
    keys = {name: pa.repeat(block[name][0], len(target_shards)) for name in _BLOCK_KEYS}
    grams_by_shard = to_list_array(grams[shard_ids.argsort(kind="stable")], sizes)
    return pa.table(keys | {"shard": target_shards, "grams": grams_by_shard})


def _score_ngram_queries(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score a stream of queries, one shard in memory at a time. Its model rows must come first."""
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for _, shard_rows in groupby(rows, lambda row: row["shard"][0]):
        model = SortedArrayShard.of(order, [])
        for is_query, group in groupby(
            shard_rows, lambda row: row["block"][0].is_valid
        ):
            if not is_query:
                model = SortedArrayShard.of(order, list(group))
            for row in group:
                grams = list_values(row["grams"])
                costs = model.costs(row["language"][0].as_py(), grams).astype(np.int32)
                costs_column = to_list_array(costs, np.array([len(costs)]))
                yield row.select([*_BLOCK_KEYS, "grams"]).append_column(
                    "costs", costs_column
                )


def _compute_block_metrics(order: int, block: pa.Table, scores: pa.Table) -> pa.Table:
    rows = _rows(block)
    scored_grams = list_values(scores["grams"])
    sort_indices = scored_grams.argsort()
    chunk_metrics = []
    scored_grams = scored_grams[sort_indices]
    costs = list_values(scores["costs"])[sort_indices].astype(np.int64)
    for chunk in _iter_text_chunks(rows):
        grams, sizes = extract_byte_ngrams(chunk, order)
        unique_grams, inverse = factorize(grams)
        text_costs = np.add.reduceat(
            costs[scored_grams.searchsorted(unique_grams)][inverse],
            lengths_to_offsets(sizes)[:-1],
        )
        chunk_metrics.append(
            pa.table(
                compute_text_counts(chunk) | {"bits": text_costs * COST_UNIT / sizes}
            )
        )
    metrics = pa.concat_tables(chunk_metrics)
    names = ["doc_id", "language", "content", *metrics.schema.names]
    language = pa.repeat(block["language"][0], len(rows))
    return pa.table(
        [rows["doc_id"], language, rows["content"], *metrics.columns], names
    )


def compute_text_metrics(texts: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Compute the ``COUNT_COLUMNS`` and ``bits`` per byte for ``select_language_texts`` output.

    The ``text`` column is replaced by its digest, ``content``.
    """
    ship_package(texts.sparkSession)
    order, n_shards = model.order, model.n_shards
    n_blocks = expr(f"ceil(sum(octet_length(text) + 32) / {BLOCK_BYTES}) AS n_blocks")
    block_counts = broadcast_if_small(
        materialize(texts.groupBy("language").agg(n_blocks))
    )
    blocks = (
        texts.join(block_counts, "language")
        .selectExpr(
            "language", "doc_id", "unhex(md5(text)) AS content", "text", "n_blocks"
        )
        .selectExpr(
            "* EXCEPT (n_blocks)", "pmod(xxhash64(doc_id, content), n_blocks) AS block"
        )
        .mapInArrow(_compress_blocks, "language long, block long, rows binary")
        .repartition(*_BLOCK_KEYS)
        .groupBy(*_BLOCK_KEYS)
    )
    queries = blocks.applyInArrow(
        lambda block: _build_ngram_queries(order, n_shards, block),
        "language long, block long, shard long, grams array<long>",
    )
    scores = (
        model.arrays.unionByName(queries, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", "block")
        .mapInArrow(
            partial(_score_ngram_queries, order),
            "language long, block long, grams array<long>, costs array<int>",
        )
    )
    counts_ddl = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    keys_ddl = texts.select("doc_id", "language").schema.toDDL()
    return blocks.cogroup(scores.groupBy(*_BLOCK_KEYS)).applyInArrow(
        lambda block, block_scores: _compute_block_metrics(order, block, block_scores),
        f"{keys_ddl}, content binary, {counts_ddl}, bits double",
    )
