"""Test collocation mining against brute-force n-gram counts. The short texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from starsieve.llm import jobs
from starsieve.llm.phrases import mining
from starsieve.llm.phrases.collocations import lift_score, mine_collocations
from starsieve.workspace import create_local_df
from tests.llm.tables import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    with_conflicting_columns,
)


def stretches(words, max_length):
    return (
        tuple(words[start : start + size])
        for size in range(1, max_length + 1)
        for start in range(len(words) - size + 1)
    )


def reference_phrases(docs, min_count=100, max_words=5, top=2000, absorbed_percent=100):
    counts_by_lang = defaultdict(Counter)
    for doc in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(doc["text"])):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts_by_lang["und" if doc["lang"] is None else doc["lang"]].update(
                stretches(words, max_words)
            )
    for lang, freq in counts_by_lang.items():
        n_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase for phrase in freq if len(phrase) > 1 and freq[phrase] >= min_count
        }
        subsumed = {
            subphrase
            for candidate in candidates
            for subphrase in stretches(candidate, len(candidate) - 1)
            if 100 * freq[candidate] >= absorbed_percent * freq[subphrase]
        }
        rows = []
        for phrase in candidates - subsumed:
            count, splits = freq[phrase], [
                (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scored = [
                (left, right, n_words, 1000 * count * n_words // (left * right))
                for left, right in splits
            ]
            rows.append(
                (" ".join(phrase), count, *min(scored, key=lambda split: split[-1]))
            )
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows[:top], 1))


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def test_job_matches_reference(spark, sample_dir, sample_docs):
    result_df = jobs.phrase_collocations(spark, sample_dir)
    assert {
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert collect_sorted(result_df) == sorted(reference_phrases(sample_docs)) != []


@pytest.mark.parametrize(
    "options",
    [
        {"min_count": 2},
        {"min_count": 9, "max_words": 4, "top": 25, "absorbed_percent": 30},
    ],
)
def test_edge_case_texts_match_reference_across_blocks(spark, monkeypatch, options):
    monkeypatch.setattr(mining, "BLOCK_BYTES", 700)
    monkeypatch.setattr(mining, "BUCKET_GROUPS", 20)
    rng = random.Random(5)
    words = [
        "a",
        "a",
        "B",
        "b",
        "É",
        "é",
        "😀",
        "￮",
        "x\0y",
        "new york city hall",
        ".",
        "\t",
        "\r",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(300)]
    docs_df = create_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS, "ends here", "starts there"]
    )
    docs_df = with_conflicting_columns(docs_df.union(docs_df)).selectExpr(
        "*", "1 n", "2 count", "3 phrase"
    )
    expected = sorted(reference_phrases(docs_df.collect(), **options))
    assert collect_sorted(mine_collocations(docs_df, **options)) == expected
    assert {row[0] for row in expected} == {"en", "und"}


@pytest.mark.parametrize(
    "plain", [[], [None, "", " .. "], ["one. one. one"], ["a b c a c b"]]
)
def test_returns_empty_result_without_frequent_phrases(spark, plain):
    assert (
        mine_collocations(create_documents_df(spark, plain), min_count=2).collect()
        == []
    )


def test_lift_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**14, 10**16, 10**15, 10**15),
        (10**14, 10**16 - 1, 10**15, 10**15),
        (100, 3 * 10**16 + 7, 101, 103),
    ]
    counts_df = create_local_df(spark, counts, "a long, n long, l long, r long")
    scores = [
        row[0] for row in counts_df.selectExpr(lift_score("a", "n", "l", "r")).collect()
    ]
    assert scores == [
        1000 * count * n_words // (left * right)
        for count, n_words, left, right in counts
    ]
