"""Cluster near-duplicate vectors by cosine similarity within the leaves of a ``ProjectionForest``.

Quantized vectors (codes) are shuffled to the forest's forks, and one task searches all leaves under
a fork. Full-precision vectors are fetched only where the codes are inconclusive. Both shuffles run
in sequential batches (waves), each of which cleans up its shuffle files, so disk usage does not
grow with the number of trees.

Tasks never emit pairs, only an edge count and a local component root per vector. Two optimizations
keep large duplicate clusters cheap without losing edges. Vectors within half the threshold angle of
a common centroid form a *clique*: the triangle inequality guarantees that they all match, so they
are counted rather than compared. Skewed forks are split into slices that are searched pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, pmod, xxhash64

from starsieve.functions.text import quoted
from starsieve.llm.arrays import to_list_array
from starsieve.llm.dedup.components import connected_components
from starsieve.llm.dedup.leaf_search import NO_CLIQUE, search_quantized, search_exact
from starsieve.llm.dedup.projection_forest import ProjectionForest
from starsieve.llm.dedup.vector_codes import (
    cosine_to_distance,
    quantize_vectors,
    iter_unit_vectors_by_dim,
)
from starsieve.llm.frames import sample_by_hash
from starsieve.workspace import broadcast_if_small, materialize, release, ship_package

_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_MIN_SAMPLED_CLIQUE = 8
# Full-precision vectors are shuffled twice, so two waves per copy keep each wave's disk usage
# at about the size of the table.
_EXACT_WAVES_PER_COPY = 2
_TILE_KEYS = ("fork", "low", "high")
_EDGE_SCHEMA = "vec_id long, root long, n_links long"
_SEARCH_RESULT_SCHEMA = f"""{_EDGE_SCHEMA}, undecided boolean, slack float, clique long,
    fork long, slice long, low long, high long"""


def _find_clique_centroids(
    sample_codes: pa.Array, threshold: float
) -> list[np.ndarray]:
    """Return the normalized centroids of the clusters large enough to detect in the sample."""
    centroids = []
    for _, unit_vectors in iter_unit_vectors_by_dim(sample_codes):
        unassigned = np.ones(len(unit_vectors), bool)
        for idx, unit_vector in enumerate(unit_vectors):
            if not unassigned[idx]:
                continue
            is_neighbor = unassigned & (unit_vectors @ unit_vector >= threshold)
            if is_neighbor.sum() >= _MIN_SAMPLED_CLIQUE:
                centroid = unit_vectors[is_neighbor].sum(axis=0)
                centroids.append(centroid / np.linalg.norm(centroid))
                unassigned &= ~is_neighbor
    return centroids


def _assign_cliques(
    codes_df: DataFrame, centroids: list[np.ndarray], threshold: float
) -> DataFrame:
    """Add ``clique``: the first centroid within range after allowing for quantization error."""
    radius = cosine_to_distance(math.cos(math.acos(threshold) / 2))

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cliques = np.full(len(batch), NO_CLIQUE)
            max_distance = radius - batch["slack"].to_numpy().astype(np.float64)
            min_cosine = np.where(max_distance > 0, 1 - max_distance**2 / 2, np.inf)
            for indices, unit_vectors in iter_unit_vectors_by_dim(batch["code"]):
                for clique_id, centroid in reversed(list(enumerate(centroids))):
                    if len(centroid) == unit_vectors.shape[1]:
                        cliques[
                            indices[unit_vectors @ centroid >= min_cosine[indices]]
                        ] = clique_id
            yield batch.append_column("clique", pa.array(cliques))

    return codes_df.mapInArrow(
        assign_batches, f"{codes_df.schema.toDDL()}, clique long"
    )


def _route_to_forks(
    codes_df: DataFrame, forest: ProjectionForest, trunks: slice
) -> DataFrame:
    """Return one row for each vector and each ``fork`` it is routed to in the given trunks."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, unit_vectors in iter_unit_vectors_by_dim(batch["code"]):
                rows, forks = forest.forks(unit_vectors, trunks)
                fork_ids = to_list_array(
                    forks[np.argsort(rows, kind="stable")], np.bincount(rows)
                )
                yield batch.take(indices).append_column("fork", fork_ids)

    routed_df = codes_df.mapInArrow(
        route_batches, f"{codes_df.schema.toDDL()}, fork array<long>"
    )
    return routed_df.withColumn("fork", explode("fork"))


def _find_skewed_forks(routed_df: DataFrame, slice_size: int) -> DataFrame:
    """Return slice counts for oversized forks. Each fork's largest clique is sliced separately."""
    return (
        routed_df.groupBy("fork", "clique")
        .agg(
            expr("count(*) AS size"), expr(f"count_if(clique != {NO_CLIQUE}) AS bound")
        )
        .groupBy("fork")
        .agg(expr("sum(size) AS size"), expr("max(struct(bound, clique)) AS main"))
        .filter(f"size > {slice_size}")
        .selectExpr(
            "fork",
            f"nullif(main.clique, {NO_CLIQUE}) AS main_clique",
            f"ceil(main.bound / {slice_size}) AS main_slices",
            f"greatest(ceil((size - main.bound) / {slice_size}), 1) AS other_slices",
        )
    )


def _assign_tiles(routed_df: DataFrame, skewed_forks_df: DataFrame) -> DataFrame:
    """Replicate each row to every tile, or (``low``, ``high``) slice pair, that includes its slice.

    The slices of a fork's largest clique are not paired with each other.
    """
    return (
        routed_df.join(skewed_forks_df, "fork", "left")
        .fillna({"main_slices": 0, "other_slices": 1})
        .selectExpr(
            "*",
            """IF(clique = main_clique, other_slices + pmod(xxhash64(vec_id), main_slices),
                pmod(xxhash64(vec_id), other_slices)) AS slice""",
            """explode(sequence(0, other_slices - 1 + IF(clique = main_clique, 0, main_slices)))
                AS partner""",
        )
        .selectExpr(
            *routed_df.columns,
            "slice",
            "least(slice, partner) AS low",
            "greatest(slice, partner) AS high",
        )
    )


def _materialize_sequentially(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, checkpointing each and removing its shuffle files before the next."""
    checkpointed_dfs = []
    for df in dfs:
        checkpointed_dfs.append(df.checkpoint())
        df.rdd.cleanShuffleDependencies(blocking=True)
    return reduce(DataFrame.unionByName, checkpointed_dfs)


def _compute_exact_edges(
    undecided_df: DataFrame,
    valid_df: DataFrame,
    num_waves: int,
    forest: ProjectionForest,
    threshold: float,
) -> DataFrame:
    """Join undecided rows to their full-precision vectors and resolve their ambiguous pairs."""

    def search_tile(tile: pa.Table) -> pa.Table:
        return search_exact(tile, forest, threshold)

    def search_wave(wave_idx: int) -> DataFrame:
        wave_df = undecided_df.filter(
            pmod(xxhash64(*_TILE_KEYS), lit(num_waves)) == wave_idx
        )
        ids_df = broadcast_if_small(wave_df.select("vec_id").distinct())
        tiles_df = wave_df.join(
            _deduplicate_by_id(valid_df.join(ids_df, "vec_id", "left_semi")), "vec_id"
        )
        return tiles_df.groupBy(*_TILE_KEYS).applyInArrow(search_tile, _EDGE_SCHEMA)

    return _materialize_sequentially(map(search_wave, range(num_waves)))


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _build_clique_edges(codes_df: DataFrame) -> DataFrame:
    members_df = codes_df.filter(f"clique != {NO_CLIQUE}").select("vec_id", "clique")
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    stats_df = members_df.groupBy("clique").agg(
        expr("min(vec_id) root"), expr("count(*) - 1 n_links")
    )
    return members_df.join(broadcast(stats_df), "clique").drop("clique")


def cluster_embeddings(
    df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    leaf_size: int = 256,
    spill: float = 0.1,
    slice_size: int = 16_384,
    centroid_sample_size: int = 4096,
    wave_copies: float = 5,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component)
    and ``kept`` for each input row.

    Every edge has a cosine similarity of at least ``threshold`` in double precision. The forest
    scales with the table so that a pair exactly at the threshold is found with probability
    ``recall``; more similar pairs have higher recall. ``spill`` is the overlap at each split, in
    standard deviations. Cliques are detected in a sample of ``centroid_sample_size`` vectors; all
    other clusters are compared pairwise. A task holds at most two slices of about ``slice_size``
    vectors. Each wave shuffles enough trunks to replicate a code about ``wave_copies`` times, and
    at least one trunk. Neither ``slice_size`` nor ``wave_copies`` affects the result.

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing.
    Vectors of different dimensions never match each other. Rows with a null id have no component
    and are kept. Rows that share an id are deduplicated to their maximum vector. Other columns are
    ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    ship_package(df.sparkSession)
    vectors_df = df.selectExpr(
        f"bigint({quoted(id_column)}) AS vec_id", f"{quoted(vector_column)} AS vector"
    )
    valid_df = vectors_df.filter(_IS_VALID_VECTOR)
    quantized_df = materialize(quantize_vectors(_deduplicate_by_id(valid_df)))
    num_vectors = quantized_df.count()
    forest = ProjectionForest.sized_for(
        num_vectors, threshold, recall, leaf_size, spill, seed
    )
    sample_codes = sample_by_hash(
        quantized_df, "vec_id", centroid_sample_size
    ).toArrow()["code"]
    codes_df = materialize(
        _assign_cliques(
            quantized_df, _find_clique_centroids(sample_codes, threshold), threshold
        )
    )
    release(quantized_df)
    skewed_forks_df = materialize(
        _find_skewed_forks(_route_to_forks(codes_df, forest, slice(None)), slice_size)
    )
    slice_counts_df = broadcast_if_small(skewed_forks_df)

    def search_tile(tile: pa.Table) -> pa.Table:
        return search_quantized(tile, forest, threshold)

    results_df = _materialize_sequentially(
        _assign_tiles(_route_to_forks(codes_df, forest, trunks), slice_counts_df)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA)
        for trunks in forest.waves(wave_copies)
    )
    edge_dfs = [
        results_df.filter("n_links > 0").select("vec_id", "root", "n_links"),
        _build_clique_edges(codes_df),
    ]
    undecided_df = results_df.filter("undecided").drop("undecided", "root", "n_links")
    if num_undecided := undecided_df.count():
        num_waves = math.ceil(_EXACT_WAVES_PER_COPY * num_undecided / num_vectors)
        edge_dfs.append(
            _compute_exact_edges(undecided_df, valid_df, num_waves, forest, threshold)
        )
    edges_df = materialize(
        reduce(DataFrame.unionByName, edge_dfs).withColumnRenamed("vec_id", "node")
    )
    release(codes_df, skewed_forks_df)
    return (
        vectors_df.selectExpr("vec_id AS node")
        .join(
            edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(connected_components(edges_df), "node", "left")
        .selectExpr(
            "node AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, node) AS component_id",
            "root IS NULL AS kept",
        )
    )
