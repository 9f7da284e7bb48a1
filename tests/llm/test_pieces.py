"""Test encoding and decoding against the sentencepiece library. Edge-case texts are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starsieve.llm import jobs
from starsieve.llm.pieces import coding, merging
from starsieve.llm.pieces.coding import decode, decode_ids, encode, encode_texts
from starsieve.llm.pieces.vocabulary import Vocabulary
from tests.llm.tables import (
    by_id,
    create_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "▁",
    "\n",
    "\r",
    "\t",
    "\0",
    "<s>",
    "<0x41>",
    "�",
    "the",
    "é",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=jobs.get_default_tokenizer_path(jobs.PIECE_MODEL_NAME)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(jobs.get_default_tokenizer_path(jobs.PIECE_MODEL_NAME))


def assert_matches_library(vocabulary, library, texts):
    encoded = encode(vocabulary, pa.array(texts, pa.string()))
    expected = [library.encode(text) for text in texts]
    assert encoded.to_pylist() == expected
    assert decode(vocabulary, encoded).to_pylist() == [
        library.decode(ids) for ids in expected
    ]


def test_job_digests_match_library(spark, texts, texts_dir, library, monkeypatch):
    monkeypatch.setattr(coding, "CHUNK_SIZE", 20_000)
    result_df = jobs.piece_round_trip(spark, texts_dir)
    actual = by_id(result_df)
    assert len(actual) == len(texts) and "Exchange" not in get_executed_plan(result_df)
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "")
        hash_inputs = ",".join(map(str, ids)), library.decode(ids)
        assert actual[doc_id][1:] == (
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join))
)
def test_encode_matches_library_for_arbitrary_text(vocabulary, library, input_texts):
    assert_matches_library(vocabulary, library, input_texts)


def test_encode_matches_library_for_all_pieces_and_space_runs(vocabulary, library):
    pieces = library.id_to_piece(list(range(vocabulary.size)))
    space_runs = [f"{' ' * n}{suffix}" for n in range(70) for suffix in ("", "a", "\n")]
    assert_matches_library(
        vocabulary, library, [*pieces, *(piece * 3 for piece in pieces), *space_runs]
    )


@pytest.mark.parametrize("part_size", [3, 17, merging.MAX_WORD_SYMBOLS])
def test_chunking_long_words_preserves_encoding(
    vocabulary, library, monkeypatch, part_size
):
    monkeypatch.setattr(merging, "MAX_WORD_SYMBOLS", part_size)
    rng, length = random.Random(1), 40 * part_size
    alphabets = ("etaoinshr", "ab", "-=*", "漢字一个𠀀😀", "аеинот", " ")
    words = ["".join(rng.choices(alphabet, k=length)) for alphabet in alphabets]
    periodic = [pattern * length for pattern in ("x", "-", "ab", "ing", "0")]
    assert_matches_library(
        vocabulary, library, [*words, *periodic, " " * length + "word", "short"]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.sampled_from([0, 1, 2, 35, 259, 28705])))
)
def test_decode_matches_library_for_arbitrary_ids(vocabulary, library, id_lists):
    decoded = decode(vocabulary, pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_dataframe_round_trip_preserves_text_and_other_columns(spark, vocabulary):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [None, "", " a  b\n", "😀 é"])
    )
    docs_df = docs_df.union(docs_df).selectExpr(
        "*", "'old' AS IDS", "'kept' AS decoded"
    )
    decoded_df = decode_ids(encode_texts(docs_df, vocabulary), vocabulary)
    expected_df = (
        docs_df.drop("IDS")
        .fillna({"text": ""})
        .select([f"`{name}`" for name in decoded_df.columns])
    )
    assert sorted(decoded_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )
    assert encode_texts(docs_df.filter("false"), vocabulary, decoded=True).count() == 0
    assert decode_ids(spark.sql("SELECT NULL AS ids"), vocabulary).first().text == ""


def test_rejects_invalid_ids_and_unsupported_models(vocabulary, tmp_path):
    for ids in ([vocabulary.size], [-1], [None]):
        with pytest.raises(ValueError, match="between 0 and"):
            decode(vocabulary, pa.array([ids], pa.list_(pa.int32())))
    model_proto = Path(
        jobs.get_default_tokenizer_path(jobs.PIECE_MODEL_NAME)
    ).read_bytes()
    # Appended protobuf messages override the model type and the whitespace escaping setting.
    expected_errors = {
        b"\x12\x02\x18\x01": "be BPE",
        b"\x1a\x02\x28\x00": "mark all spaces",
    }
    for override, error_message in expected_errors.items():
        (tmp_path / "foreign.model").write_bytes(model_proto + override)
        with pytest.raises(ValueError, match=error_message):
            Vocabulary.read(str(tmp_path / "foreign.model"))
