from __future__ import annotations

from collections import Counter

import corpus_pipeline
from starsieve.workspace import create_local_df
from tests.llm.tables import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_packing import (
    collect_in_sequence_order,
    reference_token_ids,
    unpacked,
)


def test_each_stage_produces_expected_output(spark, sample_docs, tmp_path):
    long_docs = [doc for doc in sample_docs if doc["n_chars"] > 200][:300]
    rows = [
        (
            i,
            doc["text"],
            doc["lang"],
            f"s{i % 8}" if i % 8 < 3 else "hot",
            doc["n_chars"],
        )
        for i, doc in enumerate(long_docs)
    ]
    # The email address is synthetic.
    rows.append(
        (1000, "The thing is that we write to ann@example.org", "en", "s0", None)
    )
    rows.append((1001, *rows[0][1:]))
    rows += [
        (2000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(docs_df := spark.read.parquet(f"{tmp_path}/{name}"))
    filtered, deduplicated, redacted, mixed = map(by_id, stage_outputs[:4])

    assert {*range(300), 1000, 1001} <= filtered.keys() and 2000 not in filtered
    assert 0 in deduplicated and 1001 not in deduplicated and len(deduplicated) > 250
    assert redacted.keys() == deduplicated.keys()
    assert redacted[1000].text.endswith("write to [EMAIL]")
    assert all(row.n_chars == len(row.text) for row in redacted.values())
    counts_before, counts_after = (
        Counter(row.source for row in output.values()) for output in (redacted, mixed)
    )
    assert (
        counts_after["hot"] / counts_after.total()
        < counts_before["hot"] / counts_before.total() - 0.03
    )
    assert all(row == redacted[doc_id] for doc_id, row in mixed.items())

    chunks = collect_in_sequence_order(stage_outputs[4])
    files = sorted(stage_outputs[3].inputFiles())
    stored_rows = [row for file in files for row in spark.read.parquet(file).collect()]
    assert len({row.source for row in stored_rows[:40]}) > 2
    expected = [
        token
        for ids in reference_token_ids(row.text for row in stored_rows)
        for token in ids
    ]
    assert unpacked(b"".join(chunk.token_bytes for chunk in chunks)) == expected


def test_run_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
