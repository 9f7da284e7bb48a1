"""Test conversation repair against a brute-force search over all edits, using synthetic turns."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pytest

from starsieve.llm import jobs
from starsieve.llm.repair import conversations
from starsieve.llm.repair.automaton import EditCosts, SuffixAutomaton
from starsieve.llm.repair.conversations import (
    plan_repairs,
    build_repair_report,
    apply_repairs,
)
from starsieve.workspace import create_local_df
from tests.helpers import settings, table
from tests.llm.repair_by_hand import find_min_cost_repair, report
from tests.llm.tables import by_id, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_short_signatures_get_min_cost_repair_with_one_node_per_suffix():
    signatures = [
        "".join(symbols) for n in range(5) for symbols in product("suaoSUAx", repeat=n)
    ]
    automaton = SuffixAutomaton(EditCosts())
    for signature in sorted(signatures, key=lambda s: s[::-1]):
        faults = [
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in signature
        ]
        rows = [(symbol.lower(), "", fault) for symbol, fault in zip(signature, faults)]
        cost, edit_script = automaton.repair(signature)
        assert (cost, edit_script.upper()) == find_min_cost_repair(rows)[:2]
    assert automaton.n_nodes == len(signatures)


def test_edit_costs_are_configurable():
    assert SuffixAutomaton(EditCosts()).repair("uu") == (2, "Kr")
    assert SuffixAutomaton(EditCosts(rerole=9, insert=1)).repair("uu") == (2, "KiKi")
    assert SuffixAutomaton(EditCosts(delete=9)).repair("s") == (4, "Ir")
    with pytest.raises(ValueError, match="cost"):
        EditCosts(insert=0)


@pytest.mark.parametrize(
    "sizes", [{}, {"SEGMENT_BITS": 1}, {"SECTION_ROWS": 2}], ids=str
)
def test_edge_case_conversations_match_brute_force(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(conversations, name, size)
    rng = random.Random(3)
    turns_by_conv = defaultdict(list)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = [
        None,
        "",
        " \t\x0b\n",
        "Hi.",
        "Hi. \r\n",
        "Why?",
        "No!",
        "cut",
        "😀",
        "a.\xa0",
        "v",
        "x" * 9999,
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in (None, *range(300))
        for _ in range(rng.randrange(7))
    ]
    rows += rows[::9]
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn, role or "", text or ""))
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, TURNS_SCHEMA)
    ).selectExpr("*", "1 segment", "2 edit")
    actual = by_id(
        build_repair_report(turns_df, spark.range(305).toDF("conv_id")), "conv_id"
    )
    assert {key: row[1:] for key, row in actual.items()} == {
        key: report(turns_by_conv[key]) for key in {*turns_by_conv, *range(305)}
    }


def test_large_conversation_is_repaired_across_partitions(spark):
    role_expr = "IF(id % 2 = 0 OR id = 7001, 'user', 'assistant')"
    text_expr = "IF(id = 29000, 0, id) || '.'"
    turns_df = spark.range(30_000).selectExpr(
        "1L conv_id", "id turn", f"{role_expr} role", f"{text_expr} text"
    )
    turns_df = turns_df.filter("turn != 2048")
    plans_df = plan_repairs(turns_df)
    assert plans_df.first()[1:7] == (1, 0, 1, 0, 3, 2 + 2 + 3 + 2)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = (
            apply_repairs(turns_df, plans_df)
            .selectExpr("*", "spark_partition_id() task")
            .collect()
        )
    assert len({row.task for row in rows}) > 4
    assert sorted(row.turn for row in rows) == list(range(30_000))
    assert all(row.role == ("user", "assistant")[row.turn % 2] for row in rows)
    edits = {
        row.turn: (row.edit, row.old_turn, row.text) for row in rows if row.edit != "K"
    }
    assert edits == {
        2048: ("I", None, ""),
        7001: ("R", 7001, "7001."),
        29000: ("I", None, ""),
    }


def test_duplicate_turn_numbers_are_split_into_bounded_sections(spark):
    turns_df = spark.range(20_000).selectExpr(
        "1L conv_id",
        "IF(id < 10000, NULL, 7) turn",
        "IF(id < 10000, 'user', 'assistant') role",
        "'Again.' text",
    )
    plans_df = plan_repairs(turns_df)
    plan = plans_df.first()
    assert [section.size for section in plan.sections] == [4096, 4096, 1808] * 2
    assert (plan.gaps, plan.duplicate, plan.audit) == (
        0,
        19_998,
        ("K" + "D" * 9999) * 2,
    )
    repaired_df = apply_repairs(turns_df, plans_df).select("turn", "role", "old_turn")
    assert sorted(repaired_df.collect()) == [(0, "user", None), (1, "assistant", 7)]


def test_job_preserves_turn_texts_and_produces_valid_roles(spark, sample_dir):
    original_texts = {
        (row["conv_id"], row["turn"]): row["text"]
        for row in table(sample_dir, "conversations")
    }
    repaired_df = jobs.repaired_conversations(spark, sample_dir)
    assert all(
        original_texts.get((row.conv_id, row.old_turn), "") == row.text
        for row in repaired_df.collect()
    )
    assert plan_repairs(repaired_df).filter("gaps + illegal > 0").isEmpty()


def test_empty_input_returns_empty_report(spark):
    assert build_repair_report(create_local_df(spark, [], TURNS_SCHEMA)).collect() == []
