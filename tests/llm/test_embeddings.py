from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from starsieve.llm import jobs
from starsieve.llm.dedup.embeddings import cluster_embeddings
from starsieve.llm.dedup.projection_forest import (
    ProjectionForest,
    separation_probability,
)
from starsieve.llm.dedup.vector_codes import to_code_matrix, quantize_vectors
from starsieve.workspace import create_local_df
from tests.llm.tables import by_id, find_connected_components, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def assert_groups_match_brute_force(spark, vectors, **options):
    edges = np.argwhere(
        np.triu(normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9, 1)
    ).tolist()
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(range(len(vectors)), edges)
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert sorted(map(tuple, cluster_embeddings(vectors_df, **options).collect())) == [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in components.items()
    ]


def test_clusters_match_brute_force_with_oversized_leaves(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.standard_normal((300, 32)))
    vectors = np.vstack(
        [
            base_vectors,
            generate_vectors_at_cosine(rng, base_vectors[:60], 0.92),
            generate_vectors_at_cosine(rng, base_vectors[60:120], 0.89),
            generate_vectors_at_cosine(rng, base_vectors[[200] * 250], 0.99),
            generate_vectors_at_cosine(rng, base_vectors[[200] * 60], 0.93),
            generate_vectors_at_cosine(rng, base_vectors[[201] * 120], 0.95),
            base_vectors[[202] * 40] * 3,
        ]
    )
    assert_groups_match_brute_force(
        spark, vectors, recall=0.999999, leaf_size=64, slice_size=100
    )


def test_job_finds_injected_near_duplicates_with_default_settings(spark, tmp_path):
    rng = np.random.default_rng(5)
    base_vectors = normalize_rows(rng.standard_normal((3000, 64)))
    injected = [
        generate_vectors_at_cosine(rng, base_vectors[:100], cosine)
        for cosine in (0.99, 0.93, 0.905, 0.895)
    ]
    vectors = np.vstack([base_vectors, *injected])
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected_degrees = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    actual_degrees = [
        row.n_links
        for row in sorted(jobs.embedding_duplicates(spark, str(tmp_path)).collect())
    ]
    assert (actual_degrees <= expected_degrees).all() and sum(
        actual_degrees
    ) >= 0.99 * expected_degrees.sum() > 600


def test_finds_all_pairs_in_leaves_spanning_multiple_blocks(spark):
    rng = np.random.default_rng(2)
    centre = normalize_rows(rng.standard_normal((1, 32)))
    vectors = np.vstack(
        [generate_vectors_at_cosine(rng, centre[[0] * 30], 0.91), centre[[0] * 1100]]
    )
    assert_groups_match_brute_force(spark, vectors, recall=0.999999)


@pytest.mark.parametrize("wave_copies", [3, 1000])
def test_pairs_within_quantization_error_of_threshold_are_verified_exactly(
    spark, wave_copies
):
    rng = np.random.default_rng(7)
    base_vectors = normalize_rows(rng.standard_normal((200, 48)))
    deltas = (1e-3, 1e-9, -1e-9, -1e-3)
    vectors = np.vstack(
        [
            base_vectors,
            *(
                generate_vectors_at_cosine(rng, base_vectors[:120], 0.9 + d)
                for d in deltas
            ),
        ]
    )
    assert_groups_match_brute_force(
        spark, vectors, recall=0.999999, slice_size=100, wave_copies=wave_copies
    )


def test_slack_bounds_quantization_error(spark):
    vectors = np.random.default_rng(8).standard_cauchy((500, 40))
    vectors_df = create_local_df(
        spark, enumerate(vectors.tolist()), "vec_id long, vector array<double>"
    )
    quantized = quantize_vectors(vectors_df).toArrow().sort_by("vec_id")
    errors = np.linalg.norm(
        normalize_rows(to_code_matrix(quantized["code"])) - normalize_rows(vectors),
        axis=1,
    )
    margins = quantized["slack"].to_numpy() - errors
    assert 0 < margins.min() and margins.max() < 1e-3


@pytest.mark.parametrize("table_size", [10**4, 10**6, 10**9])
def test_batches_cover_all_subtrees_with_bounded_replication(table_size):
    vectors = normalize_rows(np.random.default_rng(9).standard_normal((2000, 64)))
    forest = ProjectionForest.sized_for(table_size, 0.9, 0.999, 256, 0.1, seed=0)
    batch_assignments = [
        list(zip(*forest.forks(vectors, batch))) for batch in forest.waves(5)
    ]
    assert sorted(sum(batch_assignments, [])) == sorted(zip(*forest.forks(vectors)))
    assert max(map(len, batch_assignments)) < 5.5 * len(vectors)


def test_subtree_routing_matches_full_forest_routing():
    vectors = normalize_rows(np.random.default_rng(3).standard_normal((9000, 8)))
    forest = ProjectionForest.sized_for(len(vectors), 0.9, 0.99, 256, 0.1, seed=0)
    row_indices, subtree_ids = forest.forks(vectors)
    leaf_assignments = set()
    for subtree_id in np.unique(subtree_ids):
        member_indices = row_indices[subtree_ids == subtree_id]
        local_indices, leaves = forest.leaves_below(subtree_id, vectors[member_indices])
        leaf_assignments.update(zip(member_indices[local_indices], leaves))
    assert leaf_assignments == set(zip(*forest.route(vectors)))
    assert len(subtree_ids) < len(leaf_assignments) / 3


@pytest.mark.parametrize("table_size", [10**3, 10**6, 10**8])
def test_forest_maintains_recall_at_threshold_across_table_sizes(table_size):
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.standard_normal((1000, 64)))
    forest = ProjectionForest.sized_for(table_size, 0.9, 0.99, 256, 0.1, seed=0)
    left, right = (
        set(zip(*forest.route(side)))
        for side in (vectors, generate_vectors_at_cosine(rng, vectors, 0.9))
    )
    assert len({row_index for row_index, _ in left & right}) >= 975


def test_separation_probability_is_proportional_to_angle_without_spill():
    assert separation_probability(0.9, 0) == pytest.approx(
        math.acos(0.9) / math.pi, abs=1e-4
    )
    assert separation_probability(0.9, 0.1) < 0.6 * separation_probability(0.9, 0)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (1, [3.0, 1.0, 0.0]),
        (2, [3.0, 0.0, 1.0]),
        (3, [1e300, 1e300]),
        (4, [1e-300, 1e-300]),
        (5, [-1.0, -1.0]),
        (6, [1.0, 1.0, 0.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, [*rows, rows[-4]], VECTORS_SCHEMA)
    )
    clusters_df = cluster_embeddings(vectors_df)
    assert clusters_df.count() == len(rows) + 1
    assert {
        vec_id: row[1:]
        for vec_id, row in by_id(clusters_df.distinct(), "vec_id").items()
    } == {
        **{vec_id: (0, vec_id, True) for vec_id, _ in rows},
        **{1: (1, 1, True), 2: (1, 1, False), 3: (1, 3, True), 4: (1, 3, False)},
    }


def test_handles_empty_input(spark):
    assert (
        cluster_embeddings(create_local_df(spark, [], VECTORS_SCHEMA)).collect() == []
    )
