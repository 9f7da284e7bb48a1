"""Cluster near-duplicate texts by the Hamming distance between their SimHash fingerprints.

Identical fingerprints are deduplicated first, so each is searched only once. The distinct
fingerprints are partitioned into cells of bounded size such that every matching pair shares a cell,
and each cell is searched with a ``GrayIndex``. The search is exact.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from starsieve.functions.text import bind_variables, quoted
from starsieve.llm.arrays import list_lengths, list_values, lengths_to_parent_indices
from starsieve.llm.dedup.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_find,
)
from starsieve.llm.dedup.gray_index import GrayIndex
from starsieve.llm.expressions import extract_lowercase_words, text_or_empty
from starsieve.llm.frames import group_by_hash_bucket, salted_left_join
from starsieve.workspace import broadcast_if_small, materialize, ship_package

_FINGERPRINTS_PER_CELL = 2048
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Reduce each list of hashes to an integer whose bits are those set in over half of them."""
    lengths = list_lengths(hashes)
    hash_bytes = (
        list_values(hashes).astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)
    )
    bin_offsets = lengths_to_parent_indices(lengths) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(lengths)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in hash_bytes.T
    ]
    bits = np.packbits(
        2 * np.hstack(bit_counts) > lengths[:, None], axis=1, bitorder="little"
    )
    return pa.array(bits.view("<i8").ravel())


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint`` (a signed 64-bit integer) for each row.

    Shingles are word n-grams with ASCII letters lowercased, hashed with XXH64 and seed 42. Repeated
    shingles are counted each time. A text with fewer than ``shingle_words`` words is a single
    shingle; a null or blank text has fingerprint 0.
    """
    ship_package(docs.sparkSession)
    shingle_args = ", ".join(
        f"get(words, start + {offset})" for offset in range(shingle_words)
    )
    hashes_expr = bind_variables(
        f"""IF(size(words) = 0, array(), transform(
            sequence(0, greatest(size(words) - {shingle_words}, 0)),
            start -> xxhash64(concat_ws(' ', {shingle_args}))
        ))""",
        words=extract_lowercase_words(text_or_empty(text_column)),
    )
    return docs.selectExpr(
        f"bigint({quoted(id_column)}) AS doc_id", f"{hashes_expr} AS hashes"
    ).mapInArrow(
        lambda batches: (
            pa.record_batch(
                {"doc_id": batch[0], "fingerprint": _majority_bits(batch[1])}
            )
            for batch in batches
        ),
        "doc_id bigint, fingerprint bigint",
    )


def _build_disjoint_masks(bits_expr: str, num_masks: int) -> str:
    """Return SQL that assigns the set bits of ``bits_expr`` round-robin to ``num_masks`` masks."""
    return bind_variables(
        f"""transform(sequence(0, {num_masks - 1}), hand -> aggregate(
            filter(places, (place, i) -> i % {num_masks} = hand),
            0L,
            (dealt, place) -> dealt | shiftleft(1L, place)
        ))""",
        places=f"filter(sequence(0, 63), place -> bit_get({bits_expr}, place) = 1)",
    )


def _bucket_fingerprints(
    distinct_df: DataFrame, max_distance: int, max_family: int
) -> DataFrame:
    """Assign fingerprints to buckets of bounded size such that every matching pair shares one.

    By the pigeonhole principle, a matching pair agrees on at least one of ``max_distance + 1``
    disjoint masks. A bucket (the ``family`` column) holds the fingerprints that agree on a mask.
    Oversized buckets are split recursively in the same way, on the bits that still vary in them.
    """
    num_masks = max_distance + 1
    pending_df = distinct_df.selectExpr(
        "*", "0L AS family", f"{_build_disjoint_masks('-1L', num_masks)} AS masks"
    )
    completed_dfs = []
    while True:
        bucketed_df = pending_df.withColumn("mask", explode("masks")).selectExpr(
            "node",
            "fingerprint",
            "xxhash64(family, mask, fingerprint & mask) AS family",
        )
        oversized_df = materialize(
            bucketed_df.groupBy("family")
            .agg(
                expr("count(*) AS size"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(f"size > {max(max_family, 2**num_masks)}")
            .selectExpr(
                "family", f"{_build_disjoint_masks('varying', num_masks)} AS masks"
            )
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, bucketed_df)
        flagged_df = materialize(
            bucketed_df.join(broadcast_if_small(oversized_df), "family", "left")
        )
        completed_dfs.append(flagged_df.filter("masks IS NULL").drop("masks"))
        pending_df = flagged_df.filter("masks IS NOT NULL")


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, max_family: int = 100_000
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    ``max_family`` caps the bucket size to limit the work per task. It does not affect the result.
    """

    def search_cell(cell: pa.Table) -> pa.Table:
        # Sort so that each root is the smallest id in its component and edges converge on few roots.
        cell, roots = cell.sort_by("node"), np.arange(cell.num_rows)
        for left, right in GrayIndex(cell["fingerprint"].to_numpy()).close_pairs(
            max_distance
        ):
            roots = union_find(roots, left, right)
        return build_star_edges(cell["node"].to_numpy(), roots)

    distinct_df = materialize(
        fingerprints_df.dropna(subset="doc_id")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    bucketed_df = _bucket_fingerprints(distinct_df, max_distance, max_family)
    cells = group_by_hash_bucket(
        bucketed_df, "family", bucketed_df.count() / _FINGERPRINTS_PER_CELL
    )
    roots = connected_components(cells.applyInArrow(search_cell, EDGE_SCHEMA))
    clusters_df = distinct_df.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS component_id"
    )
    return salted_left_join(
        fingerprints_df, clusters_df, ["fingerprint"], spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "IF(doc_id IS NULL, NULL, component_id) AS component_id",
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents by SimHash.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the connected
    component) for each input row.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Null and blank texts
    have fingerprint 0 and are matched like any other. Rows with a null id match nothing and have no
    component. Duplicate rows get the same result, other columns are ignored, and empty input
    produces an empty result.
    """
    fingerprints_df = materialize(
        compute_fingerprints(docs, shingle_words, id_column, text_column)
    )
    return cluster_fingerprints(fingerprints_df, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_simhash`` cluster, unchanged.

    Ties on id are broken by ascending text order. All rows with a null id are kept.
    """
    clusters_df = cluster_by_simhash(
        docs, shingle_words, max_distance, id_column, text_column
    )
    quoted_id = quoted(id_column)
    quoted_text = quoted(text_column)
    deduplicated_df = (
        docs.selectExpr(f"bigint({quoted_id}) AS doc_id", "struct(*) AS doc")
        .join(clusters_df.filter("doc_id = component_id"), "doc_id", "left_semi")
        .selectExpr(
            "doc",
            f"row_number() OVER (PARTITION BY doc_id ORDER BY doc.{quoted_text}) AS copy",
        )
        .filter("copy = 1")
    )
    return deduplicated_df.select("doc.*").union(docs.filter(f"{quoted_id} IS NULL"))
