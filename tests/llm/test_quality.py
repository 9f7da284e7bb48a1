from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from starsieve.llm import jobs
from starsieve.llm.quality import kneser_ney, scoring
from starsieve.llm.quality.kneser_ney import (
    COST_UNIT,
    SortedArrayShard,
    train_kneser_ney,
)
from starsieve.llm.quality.perplexity import evaluate_quality, select_language_texts
from starsieve.llm.quality.scoring import compute_text_metrics
from starsieve.workspace import create_local_df
from tests.llm.tables import (
    by_id,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for size in range(order, 0, -1):
            n = Counter(counts.values())
            for count in (1, 2, 3):
                can_estimate = n[count] and n[1] + n[2]
                ratio = (
                    can_estimate and n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
                )
                discount = count - (count + 1) * ratio
                self.discounts[size, count] = (
                    discount if 0 < discount < count else count / 2
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xfe"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def chance(self, ngram):
        lower_order_prob = self.chance(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (next_counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = {
            byte: self.discounts[len(ngram), min(n, 3)]
            for byte, n in next_counts.items()
        }
        discounted_count = next_counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            next_counts.values()
        )

    def bits(self, text):
        return -np.mean([math.log2(self.chance(ngram)) for ngram in self.grams(text)])


def test_counts_match_brute_force(spark, texts, texts_dir):
    actual = by_id(jobs.document_quality(spark, texts_dir))
    assert [actual[i][1:7] for i in range(len(texts))] == [
        reference_counts(text) for text in texts
    ]
    assert all(row.kept is False for row in actual.values() if row.base_failed)


def test_model_matches_reference_regardless_of_shard_and_block_size(
    spark, texts, monkeypatch
):
    train_texts = [text[:400] for text in texts[:30]]
    eval_texts = [*train_texts[:6], "unseen wörds 😀 here", "", None, train_texts[1]]
    model = train_kneser_ney(
        select_language_texts(create_documents_df(spark, train_texts)), order=4
    )
    reference_models = [ReferenceKneserNey(train_texts[::5], 4)]
    reference_models += [
        ReferenceKneserNey([text for i, text in enumerate(train_texts) if i % 5], 4)
    ] * 4
    expected = [reference_models[i % 5].bits(text) for i, text in enumerate(eval_texts)]
    eval_df = select_language_texts(create_documents_df(spark, eval_texts))
    metrics = by_id(compute_text_metrics(eval_df, model))
    assert [metrics[i].bits for i in range(len(eval_texts))] == pytest.approx(
        expected, abs=1e-4
    )
    monkeypatch.setattr(kneser_ney, "SHARD_ENTRIES", 25)
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 500)
    sharded_model = train_kneser_ney(
        select_language_texts(create_documents_df(spark, train_texts)), order=4
    )
    assert (
        sharded_model.n_shards > 256
        and by_id(compute_text_metrics(eval_df, sharded_model)) == metrics
    )

    shard = SortedArrayShard.of(4, model.arrays.toArrow().to_batches())
    for context in (b"the", b"zzz", b"\xff\xff\xff"):
        costs = shard.costs(
            metrics[1].language, int.from_bytes(context) << 8 | np.arange(256)
        )
        assert np.sum(2.0 ** (-costs * COST_UNIT)) == pytest.approx(1, abs=1e-4)


def test_perplexity_bounds_keep_clean_text_and_reject_outliers(
    spark, sample_dir, sample_docs
):
    rng = Random(0)
    french = next(
        d["text"] for d in sample_docs if d["lang"] == "fr" and d["n_chars"] > 900
    )
    # Synthetic cases: gibberish, text with the wrong language label, and repeated boilerplate.
    gibberish, boilerplate = (
        " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(90))
        for _ in range(2)
    )
    synthetic_rows = [(-1, gibberish, "en"), (-2, french, "en")]
    synthetic_rows += [(-3 - i, f"{boilerplate} {i}", "en") for i in range(20)]
    rows = [(doc["doc_id"], doc["text"], doc["lang"]) for doc in sample_docs]
    docs_df = create_local_df(
        spark, rows + synthetic_rows, "doc_id long, text string, lang string"
    )
    actual = by_id(evaluate_quality(with_conflicting_columns(docs_df)))
    assert not any(
        actual[doc_id].base_failed or actual[doc_id].kept for doc_id in (-1, -2, -3)
    )
    assert actual[-2].perplexity > actual[-2].max_perplexity
    assert actual[-3].perplexity < actual[-3].min_perplexity
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    clean, low_quality = (
        [actual[label["doc_id"]] for label in labels if label["quality"] == q]
        for q in (1, 0)
    )
    assert np.mean([row.kept for row in clean if not row.base_failed]) > 0.97
    assert np.mean([row.kept for row in low_quality]) < 0.2


def test_perplexity_bounds_reject_partially_corrupted_texts(
    spark, sample_dir, sample_docs
):
    rng = Random(0)
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    clean_ids = {label["doc_id"] for label in labels if label["quality"] == 1}
    long_docs = [
        doc
        for doc in sample_docs
        if doc["doc_id"] in clean_ids and doc["n_chars"] > 900
    ]
    english, french = (
        [d["text"] for d in long_docs if d["lang"] == lang] for lang in ("en", "fr")
    )
    # Synthetic cases: otherwise clean texts that are 20% random letters or 30% another language.
    noise = [
        " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(25))
        for _ in range(3)
    ]
    suffixes = [*noise, *(text[:300] for text in french[:3])]
    synthetic_rows = [
        (-1 - i, f"{english[i][:700]} {suffix}", "en")
        for i, suffix in enumerate(suffixes)
    ]
    rows = [(doc["doc_id"], doc["text"], doc["lang"]) for doc in sample_docs]
    docs_df = create_local_df(
        spark, rows + synthetic_rows, "doc_id long, text string, lang string"
    )
    actual = by_id(evaluate_quality(docs_df))
    assert [actual[doc_id].reason for doc_id, _, _ in synthetic_rows] == [
        "high_perplexity"
    ] * 6


def test_rare_languages_fall_back_to_pooled_statistics(spark, sample_docs):
    rng = Random(0)
    english = [
        d["text"]
        for d in sample_docs
        if d["lang"] == "en" and 900 < d["n_chars"] < 3000
    ]
    clean_texts = [text for text in english if not any(reference_counts(text)[2:4])][:2]
    # Synthetic cases: random letters with a null language and with one no other document uses.
    noise = [
        " ".join("".join(rng.choices("abcdefghijk", k=6)) for _ in range(90))
        for _ in "ab"
    ]
    synthetic_rows = list(
        zip(range(-4, 0), [*noise, *clean_texts], [None, "xx", None, "yy"])
    )
    rows = [
        (d["doc_id"], d["text"], d["lang"])
        for d in sample_docs
        if d["text"] not in clean_texts
    ]
    docs_df = create_local_df(
        spark, rows + synthetic_rows, "doc_id long, text string, lang string"
    )
    actual = by_id(evaluate_quality(docs_df))
    assert [actual[doc_id].reason for doc_id in range(-4, 0)] == [
        "high_perplexity"
    ] * 2 + [None] * 2


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, texts):
    docs_df = create_local_df(
        spark, [(None, texts[0], None)] * 2, "doc_id long, text string, lang string"
    )
    assert [row.kept for row in evaluate_quality(docs_df).collect()] == [True, True]
    assert evaluate_quality(docs_df.limit(0)).collect() == []
