"""All addresses, numbers and secrets in these tests are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from starsieve.llm import jobs
from starsieve.llm.pii.boosting import BoostedTrees
from starsieve.llm.pii.detector import detect_pii, fit_detector, redact_pii
from starsieve.llm.pii.practice import generate_synthetic_documents
from starsieve.workspace import create_local_df
from tests.llm.tables import (
    by_id,
    create_documents_df,
    has_native_plan,
    get_executed_plan,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    digits = extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


STRICT_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
EDGE_CASE_TEXTS = [
    "😀 a@b.c_d@e.f a@b@c.d x@y. .@-.- \x01a@b.c\x01",
    "1.2.3.4.5.6.7.8 256.1.1.1.1 000000000000255.0.0.1 99999999999.1.1.1 ٣.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1111 1, 000000000000, 00000000000, 4111  111111111111",
    "+000000000000@1.2.3.4 +1 (555) 555-0100) +12345678 +1234567890123456",
    "9" * 50_000 + " " + "1 " * 50_000 + "a@" + "b." * 20_000 + "c",
    "x@example.org " * 3000,
]


def reference_spans(text):
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, is_valid)) in enumerate(
            STRICT_PATTERNS.items()
        )
        for match in re.finditer(pattern, re.sub(r"x{999,}|9{999,}", blank, text or ""))
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def blank(match):
    """Mask a long character run with spaces; it has no PII and would cause quadratic regex backtracking."""
    return " " * len(match[0])


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_documents(spark))


def test_job_baseline_spans_equal_strict_pattern_matches(spark, texts, tmp_path):
    rng = Random(0)
    fragments = [*"0123456789.. -+@a(_é", "0000", "1.1", "a@b.c"]
    fuzz_texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    texts = [*texts, *EDGE_CASE_TEXTS, *fuzz_texts]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = jobs.personal_data(spark, str(tmp_path))
    assert has_native_plan(report_df) and "Exchange" not in get_executed_plan(report_df)
    results_by_id = by_id(report_df)
    for doc_id, text in enumerate(texts):
        spans = reference_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in STRICT_PATTERNS
        ]
        assert list(results_by_id[doc_id][1:6]) == [
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        ], text
        baseline_spans = set(spans)
        assert [
            span
            for span in results_by_id[doc_id].spans.split(",")
            if span in baseline_spans
        ] == spans


def test_held_out_precision_and_recall(spark, detector):
    held_out_df = generate_synthetic_documents(
        spark, count=600, seed=1
    ).withColumnRenamed("spans", "truth")
    rows = detect_pii(held_out_df, detector).collect()
    true_spans = {
        (row.doc_id, span.start, span.stop) for row in rows for span in row.truth
    }
    predicted_spans = {
        (row.doc_id, span.start, span.stop) for row in rows for span in row.spans
    }
    assert len(true_spans & predicted_spans) > 0.95 * len(true_spans)
    assert len(true_spans & predicted_spans) > 0.88 * len(predicted_spans)


def test_uses_context_to_classify_ambiguous_formats(spark, detector):
    digest = "0123456789abcdef0123456789abcdef01234567"
    number = "4000123412341235"
    expected_redactions = {
        f'set token = "{digest}" now': 'set token = "[SECRET]" now',
        f"and then {number} was found": "and then [CARD] was found",
        f"both {number} {number} went": "both [CARD] [CARD] went",
        "please call 5550100123 soon": "please call [PHONE] soon",
        "ann [at] example [dot] org wrote": "[EMAIL] wrote",
        "😀" * 1500 + "a@example.org and 10.0.0.1": "😀" * 1500 + "[EMAIL] and [IP]",
        "+000000000000@1.2.3.4!": "[EMAIL]!",
    }
    non_pii_texts = [
        None,
        "",
        f"see commit {digest}.",
        f"order {number} left",
        "Version 2.0 of 2024",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*expected_redactions, *non_pii_texts])
    )
    redacted_df = redact_pii(docs_df, detector)
    assert redacted_df.drop("text").collect() == docs_df.drop("text").collect()
    assert [row.text for row in redacted_df.collect()] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_redacts_only_sample_documents_containing_pii(spark, detector, sample_docs):
    pii_pattern = re.compile(r"@|\d{16}|\d+\.\d+\.\d+\.\d+|555-\d{4}|[0-9a-fA-F]{40}")
    texts = [doc["text"] for doc in sample_docs]
    redacted_by_id = by_id(redact_pii(create_documents_df(spark, texts), detector))
    for doc_id, text in enumerate(texts):
        assert not pii_pattern.search(redacted_by_id[doc_id].text)
        assert (redacted_by_id[doc_id].text != text) == bool(pii_pattern.search(text))


def test_boosted_tree_sql_margins_match_python(spark):
    features = np.random.default_rng(0).integers(6, size=(300, 3))
    labels = (features[:, 0] > 2) != (features[:, 1] > 3)
    model = BoostedTrees.fit(features, labels.astype(int), rounds=10)
    features_df = create_local_df(spark, zip(features.tolist()), "features array<int>")
    sql_margins = [
        row[0] for row in features_df.selectExpr(model.sql("features")).collect()
    ]
    assert sql_margins == pytest.approx(model.margins(features))
    assert ((np.array(sql_margins) > 0) == labels).all()


def test_empty_input_is_accepted_for_detection_and_rejected_for_training(
    spark, detector
):
    assert detect_pii(create_documents_df(spark, []), detector).collect() == []
    with pytest.raises(ValueError, match="true and false"):
        fit_detector(generate_synthetic_documents(spark, count=0))
