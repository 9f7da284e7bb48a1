from __future__ import annotations

import re

import pytest

from starsieve.llm import jobs
from starsieve.llm.licenses.scan import scan_licenses
from starsieve.llm.licenses.templates import NOTICE_TEMPLATES, Template
from starsieve.workspace import create_local_df
from tests.llm.tables import (
    ascii_lower,
    by_id,
    create_documents_df,
    has_native_plan,
    with_conflicting_columns,
)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Synthetic test data.
EDGE_CASE_TEXTS = [
    "cc by cc by CC-BY cc cc by",
    "gnu general public gnu general public license general public license",
    "gnu general x license, gnu x public license, gnu general. Public license!",
    "MIT_License submit license mit licenses mit license émit license",
    "apache",
    "license apache",
    "filler " * 20_000 + "Apache\nLicense",
]


def reference_phrase_matches(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_job_finds_all_license_name_occurrences(spark, texts, tmp_path):
    texts = [*texts, *EDGE_CASE_TEXTS]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = jobs.document_licenses(spark, str(tmp_path))
    results_by_id = by_id(report_df)
    assert has_native_plan(report_df)
    assert [results_by_id[i][1:6] for i in range(len(texts))] == [
        reference_phrase_matches(text) for text in texts
    ]
    for row in results_by_id.values():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0 < row.score <= 1) if row.labels else row.score == 0


def test_matches_edited_notices_across_alignment_offsets(spark):
    words = re.findall(r"\w+", NOTICE_TEMPLATES[0].text)
    edited = [
        *words[:20],
        "quite",
        "freely",
        *words[20:40],
        *words[43:55],
        "other",
        *words[56:],
    ]
    fragmented = [
        word
        for start in range(0, 60, 10)
        for word in [*words[start : start + 10], *["x"] * 20]
    ]
    texts = [
        " ".join(["intro"] * 5 + variant)
        for variant in (words, edited, words[:20], fragmented)
    ]
    texts.append(" ".join([*words, "and", *words]))
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    results_by_id = by_id(scan_licenses(docs_df, NOTICE_TEMPLATES[:1]))
    spans = [
        [(span.start, span.stop) for span in results_by_id[i].spans]
        for i in range(len(texts))
    ]
    n_words = len(words)
    assert spans == [
        [(5, 5 + n_words)],
        [(5, 5 + len(edited))],
        [],
        [],
        [(0, n_words), (n_words + 1, 2 * n_words + 1)],
    ]
    assert results_by_id[1].spans[0].score == pytest.approx((n_words - 4) / n_words)
    assert (
        by_id(scan_licenses(docs_df, NOTICE_TEMPLATES[:1], max_drift=0))[1].spans == []
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "a MIT License"), (1, "a MIT License"), (None, "CC BY")]
    results_by_id = by_id(
        scan_licenses(create_local_df(spark, rows, "doc_id long, text string"))
    )
    assert {
        doc_id: [span.label for span in row.spans]
        for doc_id, row in results_by_id.items()
    } == {
        1: ["mit"],
        None: ["cc-by"],
    }
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="at least 2 words"):
        scan_licenses(
            create_documents_df(spark, []), [Template("x", "gpl", exact=True)]
        )
