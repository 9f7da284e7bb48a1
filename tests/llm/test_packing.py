from __future__ import annotations

import os
import zlib
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsieve.llm import jobs
from starsieve.llm.packing import tokens
from starsieve.llm.packing.cuts import CutCosts, find_optimal_cuts
from starsieve.llm.packing.sequences import (
    assemble_sequences,
    pack_sequences,
    get_storage_sort_keys,
)
from starsieve.workspace import create_local_df
from tests.llm.tables import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)


def reference_token_ids(texts, path=None):
    tokenizer = Tokenizer.from_file(path or jobs.get_default_tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def collect_in_sequence_order(chunks_df):
    return sorted(
        chunks_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )


def unpacked(content):
    return np.frombuffer(content, "<u4").tolist()


def test_job_packs_every_token_once_in_order(spark, texts, texts_dir):
    token_ids = reference_token_ids(texts)
    chunks = collect_in_sequence_order(jobs.packed_sequences(spark, texts_dir))
    doc_id, start = 0, 0
    for chunk in chunks:
        assert (chunk.doc_id, chunk.start, chunk.doc_tokens) == (
            doc_id,
            start,
            len(token_ids[doc_id]),
        )
        chunk_token_ids = token_ids[doc_id][start : start + chunk.length]
        assert chunk_token_ids and chunk.ids_crc32 == zlib.crc32(
            np.array(chunk_token_ids, "<u4").tobytes()
        )
        start += chunk.length
        if start == chunk.doc_tokens:
            doc_id, start = doc_id + 1, 0
    assert (doc_id, start) == (len(texts), 0)

    sequences = [
        list(group) for _, group in groupby(chunks, lambda chunk: chunk.sequence_id)
    ]
    for sequence_id, sequence in enumerate(sequences):
        end_offsets = np.cumsum([chunk.length for chunk in sequence]).tolist()
        assert sequence[0].sequence_id == sequence_id and end_offsets[-1] <= 4096
        assert [chunk.offset for chunk in sequence] == [0, *end_offsets[:-1]]
        padding = 0 if end_offsets[-1].bit_count() == 1 else 4096 - end_offsets[-1]
        assert sum(chunk.padding for chunk in sequence) == padding
    assert sum(map(len, token_ids)) > 0.97 * 4096 * len(sequences)


def test_result_does_not_depend_on_partitioning(spark, texts):
    docs_df = with_conflicting_columns(create_documents_df(spark, texts[:60]))
    single_partition, multi_partition = (
        collect_in_sequence_order(
            pack_sequences(
                docs_df.repartition(n),
                jobs.get_default_tokenizer_path(),
                2,
                128,
                block_windows=16,
            )
        )
        for n in (1, 5)
    )
    assert single_partition == multi_partition
    assert unpacked(b"".join(chunk.token_bytes for chunk in single_partition)) == sum(
        reference_token_ids(texts[:60]), []
    )


def test_assembled_sequences_are_padded_and_preserve_document_tokens(spark, texts):
    input_texts = [*texts[:20], None, ""]
    pad_id = 70_000
    chunks_df = pack_sequences(
        create_documents_df(spark, input_texts),
        jobs.get_default_tokenizer_path(),
        2,
        96,
    )
    tokens_by_doc = [[] for _ in input_texts]
    for sequence in (
        assemble_sequences(chunks_df, pad_id).orderBy("sequence_id").collect()
    ):
        token_ids = unpacked(sequence.token_bytes)
        n_tokens = sequence.n_tokens
        assert token_ids[n_tokens:] == [pad_id] * (
            0 if n_tokens.bit_count() == 1 else 96 - n_tokens
        )
        for doc_id, (start, stop) in zip(
            sequence.doc_ids, pairwise([*sequence.offsets, n_tokens])
        ):
            tokens_by_doc[doc_id] += token_ids[start:stop]
    assert tokens_by_doc == reference_token_ids(input_texts)
    assert assemble_sequences(chunks_df.limit(0), pad_id).collect() == []


def test_handles_sort_key_ties_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, "last", 2),
        (2, "twice", 1),
        (2, "twice", 1),
        (None, "no id", 1),
        (3, None, None),
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, turn int")
    chunks_df = pack_sequences(
        docs_df, jobs.get_default_tokenizer_path(), 2, order_by=["turn"]
    )
    assert [chunk.doc_id for chunk in collect_in_sequence_order(chunks_df)] == [
        3,
        None,
        2,
        2,
        1,
    ]
    assert (
        pack_sequences(docs_df.limit(0), jobs.get_default_tokenizer_path(), 2).collect()
        == []
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_under_cache_eviction(texts, name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = tokens.CachingEncoder(Tokenizer.from_file(path).to_str())
    for batch in (
        texts[:20],
        [text or "" for text in EDGE_CASE_TEXTS],
        texts[10:30],
        [""],
    ):
        token_bytes, _ = encoder.encode(pa.array(batch), 2)
        assert list(map(unpacked, token_bytes.to_pylist())) == reference_token_ids(
            batch, path
        )
    _, sentence_ends = encoder.encode(
        pa.array(["One two. Three four! Five", "", "Six."]), 2
    )
    assert sentence_ends.to_pylist() == [[3, 6], [], []]


@pytest.fixture(scope="module")
def tokenizer_and_encoder():
    tokenizer = Tokenizer.from_file(jobs.get_default_tokenizer_path())
    return tokenizer, tokens.CachingEncoder(tokenizer.to_str())


# Synthetic fragments where casing, trailing punctuation or word separators could affect tokenization.
FRAGMENTS = [
    *"aJÉéßİΣ.,;:!?^'7 \n\u00a0\u030c",
    "The",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_stem_reuse_and_word_batching_preserve_token_ids(tokenizer_and_encoder, batch):
    tokenizer, encoder = tokenizer_and_encoder
    token_bytes, _ = encoder.encode(pa.array(batch), 2)
    assert list(map(unpacked, token_bytes.to_pylist())) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in batch
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_cuts_minimize_total_cost(gaps_and_costs):
    positions = np.cumsum([0, *(gap for gap, _ in gaps_and_costs)])
    costs = np.array([0, *(cost for _, cost in gaps_and_costs)])
    cost_by_position = dict(zip(positions, costs))

    def compute_total_cost(cuts):
        fits_window = all(b - a <= 10 for a, b in pairwise(cuts))
        return (
            sum(10 - (b - a) + cost_by_position[b] for a, b in pairwise(cuts))
            if fits_window
            else np.inf
        )

    interior = positions[1:-1]
    candidate_cuts = (
        cuts
        for size in range(len(interior) + 1)
        for cuts in combinations(interior, size)
    )
    min_cost = min(
        compute_total_cost([0, *cuts, positions[-1]]) for cuts in candidate_cuts
    )
    assert compute_total_cost(find_optimal_cuts(positions, costs, 10)) == min_cost


def test_only_long_sentences_can_be_truncated():
    cost_model = CutCosts(sentence=1, truncation=9, long_sentence=4)
    positions, costs = cost_model.candidates(
        np.array([0, 3, 16]), np.array([6]), window=8
    )
    assert dict(zip(positions, costs)) == {0: 0, 3: 0, 6: 1, 10: 9, 14: 9, 16: 0}


def test_storage_sort_keys_order_part_files_numerically(spark, tmp_path):
    for part_number in (7, 99999, 100000):
        (tmp_path / f"part-{part_number:05}-c000.txt").write_text(
            f"{part_number} a\n{part_number} b\n"
        )
    keyed_rows = (
        spark.read.text(str(tmp_path))
        .select(*get_storage_sort_keys(), "value")
        .collect()
    )
    assert [row.value for row in sorted(keyed_rows)] == [
        f"{n} {s}" for n in (7, 99999, 100000) for s in "ab"
    ]
