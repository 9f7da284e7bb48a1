"""Test models with normalization, user-defined symbols or no byte fallback against sentencepiece.

Each variant is the public model with modified settings. The added symbols and texts are synthetic.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from starsieve.llm import jobs
from starsieve.llm.pieces.coding import decode, encode_texts
from starsieve.llm.pieces.vocabulary import Vocabulary, _fields
from tests.llm.tables import EDGE_CASE_TEXTS, by_id, create_documents_df
from tests.llm.test_pieces import FRAGMENTS, assert_matches_library

# Symbols that prefix or overlap each other, contain spaces, or would be changed by normalization.
SYMBOLS = ["<turn>", "<turn>>", ">>end", "▁<pad>", "qq▁qq", "ＸＹ", "xyxy"]
NORMALIZATION_CHARS = [
    "ﬁ",
    "Ａ",
    "Ｘ",
    "e",
    "́",
    "̣",
    "¨",
    "\xa0",
    "​",
    "\x01",
    "㍿",
    "ᄀ",
    "ᅡ",
    "😀",
]

# Serialized protobuf fields for the messages in the model file.
SQUEEZING = b"\x20\x01"
NO_PREFIX = b"\x18\x00"
NO_BYTES = b"\x98\x02\x00"
IS_ADDED = b"\x18\x04"

VARIANTS = {
    "default settings": {
        "rule": "nmt_nfkc",
        "normalizer": SQUEEZING,
        "has_bytes": False,
    },
    "folded case with symbols": {"rule": "nmt_nfkc_cf", "symbols": SYMBOLS},
    "squeezed without prefix": {
        "normalizer": SQUEEZING + NO_PREFIX,
        "symbols": SYMBOLS,
    },
    "composed without prefix": {"rule": "nfkc", "normalizer": NO_PREFIX},
}


def field(field_number: int, payload: bytes) -> bytes:
    size = len(payload)
    *leading_groups, last_group = (
        size >> shift & 0x7F for shift in range(0, size.bit_length() or 1, 7)
    )
    return (
        bytes(
            [
                field_number << 3 | 2,
                *(0x80 | group for group in leading_groups),
                last_group,
            ]
        )
        + payload
    )


def build_model_proto(rule=None, normalizer=b"", symbols=(), has_bytes=True) -> bytes:
    base_proto = Path(
        jobs.get_default_tokenizer_path(jobs.PIECE_MODEL_NAME)
    ).read_bytes()
    parts = [
        field(*entry)
        for entry in _fields(base_proto)
        if has_bytes or b"\x06<0x" not in entry[1]
    ]
    parts += [field(1, field(1, symbol.encode()) + IS_ADDED) for symbol in symbols]
    if rule:
        parts.append(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    return b"".join(
        [*parts, field(2, b"" if has_bytes else NO_BYTES), field(3, normalizer)]
    )


@pytest.fixture(scope="module", params=VARIANTS)
def model(request, tmp_path_factory):
    path = tmp_path_factory.mktemp("model") / "variant.model"
    path.write_bytes(build_model_proto(**VARIANTS[request.param]))
    return Vocabulary.read(str(path)), SentencePieceProcessor(model_file=str(path))


fragments = st.sampled_from(
    [*FRAGMENTS, *SYMBOLS, *NORMALIZATION_CHARS, "<pad>", "qq", "xy", ">", "end"]
)


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.lists(fragments | st.text(max_size=3)).map("".join)))
def test_encode_matches_library_for_arbitrary_text(model, input_texts):
    assert_matches_library(*model, input_texts)


def test_encode_matches_library_for_characters_and_fragment_pairs(model):
    characters = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    chunks = [
        "".join(characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    parts = [*FRAGMENTS, *SYMBOLS, *NORMALIZATION_CHARS, "", "<turn", "end", "xy" * 500]
    assert_matches_library(
        *model, [*chunks, *(left + right for left in parts for right in parts)]
    )


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(["<s>", "<unk>", "▁", "▁▁", "▁a", "<0x20>", *SYMBOLS]))
    )
)
def test_decode_matches_library_for_arbitrary_ids(model, piece_lists):
    vocabulary, library = model
    id_lists = [list(map(library.piece_to_id, pieces)) for pieces in piece_lists]
    decoded = decode(vocabulary, pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_dataframe_encoding_matches_library(spark, model):
    (vocabulary, library), texts = model, [
        *EDGE_CASE_TEXTS,
        "  The ﬁrst <turn>  ＸＹ😀😀 ",
    ]
    actual = by_id(
        encode_texts(create_documents_df(spark, texts), vocabulary, decoded=True)
    )
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (actual[doc_id].ids, actual[doc_id].decoded) == (
            ids,
            library.decode(ids),
        )
