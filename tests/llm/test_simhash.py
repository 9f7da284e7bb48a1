from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
import xxhash

from starsieve.llm import jobs
from starsieve.llm.dedup.components import EDGE_SCHEMA, connected_components
from starsieve.llm.dedup.gray_index import GrayIndex, gray_rank
from starsieve.llm.dedup.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_by_simhash,
)
from starsieve.workspace import create_local_df
from tests.llm.tables import (
    DOCUMENTS_SCHEMA,
    ascii_lower,
    by_id,
    create_documents_df,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close_pairs(fingerprints, max_distance=3):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def generate_similar_fingerprints(count):
    """Generate fingerprints, most within a small Hamming distance of an earlier one."""
    rng = np.random.default_rng(1)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << int(bit) for bit in set(rng.integers(64, size=rng.integers(6)))
        )
        random_bits = int(rng.integers(2**64, dtype=np.uint64))
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))] ^ flip_mask
            if random_bits % 9
            else random_bits
        )
    return fingerprints


def test_job_matches_brute_force(spark, texts, texts_dir):
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = find_connected_components(range(len(texts)), close_pairs(fingerprints))
    actual = by_id(jobs.simhash_duplicates(spark, texts_dir))
    assert {doc_id: tuple(row)[1:] for doc_id, row in actual.items()} == {
        doc_id: (f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    }
    assert len(set(components.values())) < len(texts) - 10


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(0).integers(2**64, size=100, dtype=np.uint64)
    assert (gray_rank(ranks ^ ranks >> 1) == ranks).all()


@pytest.mark.parametrize("count", [0, 1, 2, 3, 1201])
@pytest.mark.parametrize("distance", [0, 3, 7])
def test_index_finds_each_close_pair_once(count, distance):
    fingerprints = generate_similar_fingerprints(count)[:count]
    batches = GrayIndex(np.array(fingerprints, np.uint64)).close_pairs(distance)
    actual = [
        tuple(sorted(pair)) for left, right in batches for pair in zip(left, right)
    ]
    assert sorted(actual) == close_pairs(fingerprints, distance)


def test_oversized_buckets_are_split_without_losing_edges(spark):
    fingerprints = generate_similar_fingerprints(400)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_df(
        spark, enumerate(signed), "doc_id long, fingerprint long"
    )
    actual = by_id(cluster_fingerprints(fingerprints_df, max_family=16))
    expected = find_connected_components(
        range(len(fingerprints)), close_pairs(fingerprints)
    )
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = np.random.default_rng(2).permutation(600).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (7, 7),
    ]
    actual = connected_components(
        create_local_df(spark, [*edges, (None, 3)], EDGE_SCHEMA)
    ).collect()
    expected = dict.fromkeys(range(1, 600), 0) | dict.fromkeys(
        [*range(1001, 1500), 5000], 1000
    )
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    rows = [
        (-5, "the same three words", "en", "a", 1),
        (-5, "the same three words", "en", "a", 1),
        (2, "The  SAME\tthree words", None, None, None),
        (3, None, "en", "a", 0),
        (4, " ", "en", "a", 1),
        (None, "the same three words", "de", "b", 2),
    ]
    docs_df = with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted((row[:5] for row in deduplicated_df.collect()), key=str) == [
        rows[0],
        rows[3],
        rows[5],
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(create_documents_df(spark, [])).collect() == []
