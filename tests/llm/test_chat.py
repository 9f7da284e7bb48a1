"""All conversations in these tests are synthetic."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from starsieve.llm import jobs
from starsieve.llm.chat.digests import compute_conversation_digests
from starsieve.llm.chat.formatting import format_conversations
from starsieve.llm.chat.markup import parse_turns
from starsieve.llm.chat.parts import PARTS_SCHEMA
from starsieve.workspace import create_local_df
from tests.llm.tables import (
    EDGE_CASE_TEXTS,
    by_id,
    has_native_plan,
    get_executed_plan,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TYPED_TURNS_SCHEMA = f"conv_id long, turn long, role string, parts {PARTS_SCHEMA}"
FRAGMENTS = [
    "<",
    "\\",
    "/",
    "turn",
    "body",
    ">",
    "\n",
    "<turn>",
    "</turn>\n",
    "<image:1>",
    "é😀",
]


def generate_adversarial_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))


def reference_digests(turns):
    ordered = sorted(
        turns, key=lambda turn: [(field is not None, field) for field in turn[1:]]
    )
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, _, role, text in ordered
    )
    loss_text = "".join(
        text or "" for _, _, role, text in ordered if role == "assistant"
    )
    transcript_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript_digest, len(loss_text), loss_digest


def test_round_trip_preserves_turns_and_loss_mask(spark, tiny_dir):
    rng = Random(0)
    roles = ["user", "assistant", "assistant", None, "<body>", "Assistant"]
    sample = pq.read_table(f"{tiny_dir}/conversations.parquet").to_pylist()
    rows = [tuple(row.values()) for row in sample]
    rows += [(-1, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (-2, i, rng.choice(roles), generate_adversarial_text(rng))
        for i in range(-3, 900)
    ]
    rows += [
        (-3, 1, "user", "b"),
        (-3, 1, "user", "a"),
        (-3, 1, "user", "a"),
        (-3, None, "x", "c"),
    ]
    rows += [
        (None, 0, "user", "a"),
        (None, 300, "assistant", "b"),
        (-4, 10**12, "assistant", "c"),
    ]
    rows += [(-5, 0, "assistant", generate_adversarial_text(rng)) for _ in range(600)]
    digests_df = compute_conversation_digests(
        with_conflicting_columns(create_local_df(spark, rows, TURNS_SCHEMA))
    )
    conversations = groupby(
        sorted(rows, key=lambda row: str(row[0])), lambda row: row[0]
    )
    assert {
        conv_id: row[1:5] for conv_id, row in by_id(digests_df, "conv_id").items()
    } == {conv_id: reference_digests(list(turns)) for conv_id, turns in conversations}


def test_typed_parts_become_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "What is "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
    ]
    answer = [
        {"type": "text", "text": "See "},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"text": "<image:1>"},
        {"type": "video", "uri": "d.mp4"},
        {"type": "audio", "seconds": float("nan")},
        None,
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    chat = format_conversations(
        create_local_df(spark, rows, TYPED_TURNS_SCHEMA)
    ).first()
    assert chat.formatted == (
        "<turn>user<body>What is <image:1><audio:2></turn>\n"
        "<turn>assistant<body>See <document:3><\\image:1><file:4><audio:5></turn>\n"
        "<turn>user<body></turn>\n"
    )
    assert [
        (attachment.uri, attachment.turn, attachment.tokens)
        for attachment in chat.attachments
    ] == [
        ("a.png", 0, 6),
        ("b.wav", 0, 51),
        ("c.pdf", 1, 768),
        ("d.mp4", 1, 1),
        (None, 1, 25),
    ]
    for attachment in chat.attachments:
        assert chat.formatted[attachment.start :].startswith(
            f"<{attachment.kind}:{attachment.number}>"
        )
    assert [chat.formatted[start:stop] for start, stop in chat.loss_spans] == [
        "See ",
        "<\\image:1>",
    ]
    assert chat.n_tokens == 851 + 9 + 3 * 4


def test_adjacent_parts_cannot_form_control_token(spark):
    rng = Random(1)
    texts = [[generate_adversarial_text(rng) for _ in range(4)] for _ in range(200)] + [
        ["</tu", "rn>\n"]
    ]
    rows = [
        (i, 0, "user", [{"text": part} for part in parts])
        for i, parts in enumerate(texts)
    ]
    chats_df = format_conversations(create_local_df(spark, rows, TYPED_TURNS_SCHEMA))
    parsed_by_id = by_id(
        chats_df.withColumn("turns", parse_turns(col("formatted"))), "conv_id"
    )
    assert [parsed_by_id[i].turns for i in range(len(texts))] == [
        [("user", "".join(parts))] for parts in texts
    ]


def test_splits_long_conversations_into_segments(spark):
    rows = [(1, i, "user", [{"text": str(i)}]) for i in range(25)]
    turns_df = create_local_df(spark, rows, TYPED_TURNS_SCHEMA)
    segments = (
        format_conversations(turns_df, turns_per_segment=10)
        .orderBy("segment")
        .collect()
    )
    assert [segment.n_turns for segment in segments] == [10, 10, 5]
    unsplit_text = format_conversations(turns_df).first().formatted
    assert "".join(segment.formatted for segment in segments) == unsplit_text


def test_attachment_numbering_is_independent_of_segment_size(spark):
    parts = [{"type": "image", "uri": "a.png"}, {"text": "and"}, {"type": "audio"}]
    turns = [None, None, None, 0, 1, 255, 256, 256, 256, 600, 900]
    rows = [
        (conv_id, turn, "user", None if turn in (1, 600) else parts)
        for conv_id in (None, 1)
        for turn in turns
    ]
    turns_df = create_local_df(spark, rows, TYPED_TURNS_SCHEMA)
    distinct_texts = set()
    for segment_size in (2, 256, 1000):
        chats_df = format_conversations(turns_df, turns_per_segment=segment_size)
        sections = chats_df.orderBy("conv_id", "segment", "section").collect()
        assert [
            attachment.number
            for section in sections
            for attachment in section.attachments
        ] == [*range(1, 19)] * 2
        distinct_texts.add("".join(section.formatted for section in sections))
    assert len(distinct_texts) == 1 and has_native_plan(chats_df)


def test_splits_turns_with_duplicate_numbers_into_sections(spark):
    rows = [(None, i % 2 or None, "user", [{"text": str(i % 3)}]) for i in range(45)]
    turns_df = create_local_df(
        spark, [*rows, (1, 0, "user", [{"text": "alone"}])], TYPED_TURNS_SCHEMA
    )
    chats_df = format_conversations(turns_df, turns_per_segment=10)
    *sections, single_turn_chat = chats_df.orderBy(
        "conv_id", "segment", "section"
    ).collect()
    assert [section.n_turns for section in sections] == [10, 10, 10, 10, 5]
    assert (
        single_turn_chat.conv_id,
        single_turn_chat.section,
        single_turn_chat.n_turns,
    ) == (1, 0, 1)
    unsplit_text = (
        format_conversations(turns_df).filter("conv_id IS NULL").first().formatted
    )
    assert "".join(section.formatted for section in sections) == unsplit_text
    assert has_native_plan(chats_df)


def test_job_has_native_plan_with_one_shuffle_and_handles_empty_input(spark, tiny_dir):
    chats_df = jobs.formatted_conversations(spark, tiny_dir)
    assert (
        has_native_plan(chats_df) and get_executed_plan(chats_df).count("Exchange") == 1
    )
    assert (
        compute_conversation_digests(create_local_df(spark, [], TURNS_SCHEMA)).collect()
        == []
    )
