from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest

from starsieve.llm import jobs, mixing
from starsieve.llm.mixing import (
    build_earliest_deadline_schedule,
    select_mixed_documents,
    schedule_sources,
    compute_slot_quotas,
    compute_temperature_weights,
)
from starsieve.workspace import create_local_df
from tests.llm.tables import (
    by_id,
    create_documents_df,
    has_native_plan,
    with_conflicting_columns,
)

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def create_single_block_documents(spark, **doc_counts):
    """Create the given number of documents per source, each filling one 10-character block."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return create_local_df(
        spark,
        [(i, "x" * 9, source) for i, source in enumerate(sources)],
        SOURCED_DOCUMENTS_SCHEMA,
    )


def reference_order(quotas):
    weights = [Fraction(q, sum(quotas)) for q in quotas]
    slot_counts = [0] * len(quotas)
    order = []
    for slot in range(sum(quotas)):
        released = [
            stream
            for stream, weight in enumerate(weights)
            if slot_counts[stream] // weight <= slot
        ]
        order.append(
            min(
                released,
                key=lambda stream: math.ceil(
                    (slot_counts[stream] + 1) / weights[stream]
                ),
            )
        )
        slot_counts[order[-1]] += 1
    return order


@pytest.mark.parametrize(
    "quotas", [[1], [5, 3, 2], [40, *[1] * 20], [97, 89, 13, 7, 1]]
)
def test_schedule_is_earliest_deadline_first(spark, quotas):
    schedule = (
        build_earliest_deadline_schedule(spark, quotas).orderBy("phase").collect()
    )
    assert [row.stream for row in schedule] == reference_order(quotas)


def test_schedule_is_unchanged_when_split_into_ranges(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_STRETCH_BITS", 5)
    quotas = [97, 89, 13, 7, *[2, 1] * 10]
    schedule = (
        build_earliest_deadline_schedule(spark, quotas).orderBy("phase").collect()
    )
    assert [(row.phase, row.stream) for row in schedule] == list(
        enumerate(reference_order(quotas))
    )


def test_job_matches_sequential_reference_scheduler(spark, sample_dir, sample_docs):
    rows = jobs.source_mix(spark, sample_dir).collect()
    source_chars = Counter()
    doc_lengths = {doc["doc_id"]: len(doc["text"]) + 1 for doc in sample_docs}
    for row in sorted(rows, key=lambda row: (row.block, row.offset)):
        assert (row.block, row.offset) == divmod(
            source_chars[row.source], mixing.BLOCK_CHARS
        )
        source_chars[row.source] += doc_lengths.pop(row.doc_id)
    weights = {
        row.source: Fraction(row.target_weight).limit_denominator(10**7) for row in rows
    }
    assert not doc_lengths and sum(weights.values()) == 1

    slot_counts = Counter()
    slot_by_block = {}
    exhausted_slots = []
    while any((row.source, row.block) not in slot_by_block for row in rows):
        released = [
            name
            for name in sorted(weights)
            if slot_counts[name] // weights[name] <= len(slot_by_block)
        ]
        source = min(
            released,
            key=lambda name: math.ceil((slot_counts[name] + 1) / weights[name]),
        )
        if slot_counts[source] * mixing.BLOCK_CHARS >= source_chars[source]:
            exhausted_slots.append(len(slot_by_block))
        slot_by_block[source, slot_counts[source]] = len(slot_by_block)
        slot_counts[source] += 1
    for row in rows:
        assert row.selected == (
            slot_by_block[row.source, row.block] < exhausted_slots[0]
        )
        assert row.slot == slot_by_block[row.source, row.block] or not row.selected
        assert row.release <= row.slot < row.deadline


def test_every_prefix_is_within_one_block_of_target_mix(spark):
    weights = {"hot": 10, **{f"s{i}": 1 for i in range(7)}}
    docs_df = with_conflicting_columns(
        create_single_block_documents(
            spark, **dict.fromkeys(weights, 20) | {"hot": 400}
        )
    )
    mixed_df = select_mixed_documents(
        schedule_sources(docs_df, weights, block_chars=10)
    )
    rows, counts = mixed_df.collect(), Counter()
    for n_slots, row in enumerate(rows, 1):
        counts[row.source] += 1
        assert all(
            abs(counts[name] * 17 - weight * n_slots) < 17
            for name, weight in weights.items()
        )
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and len(set(rows)) == len(rows)
        and counts["s0"] == 20
    )
    repartitioned_mix_df = select_mixed_documents(
        schedule_sources(docs_df.repartition(3), weights, block_chars=10)
    )
    assert repartitioned_mix_df.collect() == rows


def test_upsamples_small_sources_and_excludes_unweighted_sources(spark):
    docs_df = create_single_block_documents(spark, large=50, small=5, unwanted=3)
    weights = {"large": 1, "small": 1, "absent": 5}
    rows = schedule_sources(docs_df, weights, block_chars=10, max_epochs=3).collect()
    selected = [row for row in rows if row.selected]
    assert Counter(row.stream for row in selected) == {"large": 16, "small": 15}
    assert sorted(row.slot for row in selected) == list(range(31))
    assert len({row.document.doc_id for row in rows}) == 58
    assert [row.slot for row in rows if row.document.source == "unwanted"] == [None] * 3


def test_weights_are_temperature_scaled_and_capped_per_source(spark):
    docs_df = create_single_block_documents(
        spark, hot=700, middle=200, small=97, rare=2, rarer=1
    )
    weights_df = compute_temperature_weights(docs_df, block_chars=10)
    assert dict(weights_df.collect()) == pytest.approx(
        {
            "hot": 0.625,
            "middle": 0.25,
            "small": 0.12125,
            "rare": 0.0025,
            "rarer": 0.00125,
        }
    )
    assert (
        800
        <= schedule_sources(docs_df, weights_df, block_chars=10)
        .filter("selected")
        .count()
        < 810
    )


def test_downsamples_dominant_source_among_many_small_sources(spark):
    small_sources = {f"s{i}": 4 for i in range(600)}
    docs_df = create_single_block_documents(spark, hot=1200, **small_sources)
    rows = schedule_sources(
        docs_df, compute_temperature_weights(docs_df, block_chars=10), block_chars=10
    ).collect()
    quotas = {"hot": 120, **dict.fromkeys(small_sources, 1)}
    period = 720
    assert all(row.stream == row.document.source for row in rows) and len(rows) == 3600
    assert all(
        row.target_weight == pytest.approx(quotas[row.stream] / period) for row in rows
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)
    selected = sorted((row.slot, row.stream) for row in rows if row.selected)
    counts = Counter()
    for n_slots, (slot, stream) in enumerate(selected, 1):
        counts[stream] += 1
        assert slot == n_slots - 1
        assert all(
            abs(counts[name] * period - quota * n_slots) < period
            for name, quota in quotas.items()
        )
    assert counts.pop("hot") in (480, 481) and counts == small_sources


def test_sources_much_smaller_than_a_block_do_not_starve_large_source(spark):
    rows = [(i, "x" * 999, "hot") for i in range(100)]
    rows += [(i, "x", f"s{i}") for i in range(100, 700)]
    docs_df = create_local_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA)
    schedule_df = schedule_sources(
        docs_df,
        compute_temperature_weights(docs_df, block_chars=1000),
        block_chars=1000,
    )
    counts = Counter(row.stream for row in schedule_df.filter("selected").collect())
    assert counts.pop("hot") in (79, 80, 81) and len(counts) == 600


def test_computes_slot_quotas_from_weights():
    assert compute_slot_quotas({"b": 0.3, None: 0.1, "a": 0.6, "c": 0}) == {
        "a": 6,
        "b": 3,
        None: 1,
    }
    assert compute_slot_quotas({"a": 1, "b": 1e-12}) == {"a": 10**12, "b": 1}
    with pytest.raises(ValueError, match="finite"):
        compute_slot_quotas({"a": math.nan})


def test_job_schedules_every_document_between_release_and_deadline(
    spark, texts, texts_dir
):
    schedule_df = jobs.source_mix(spark, texts_dir)
    results_by_id = by_id(schedule_df)
    assert has_native_plan(schedule_df) and len(results_by_id) == len(texts)
    assert all(row.release <= row.slot < row.deadline for row in results_by_id.values())
    assert len({(row.slot, row.offset) for row in results_by_id.values()}) == len(texts)
    assert sum(row.selected for row in results_by_id.values()) > 0.7 * len(texts)


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    docs_df = create_local_df(
        spark, [(None, None, None)] * 2 + [(1, "a", "s")] * 2, SOURCED_DOCUMENTS_SCHEMA
    )
    assert (
        select_mixed_documents(
            schedule_sources(docs_df, compute_temperature_weights(docs_df))
        ).count()
        == 4
    )
    empty_df = create_documents_df(spark, [])
    assert (
        schedule_sources(empty_df, compute_temperature_weights(empty_df)).collect()
        == []
    )
