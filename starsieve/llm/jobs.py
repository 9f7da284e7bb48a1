"""Corpus processing jobs, each taking a SparkSession and a directory of Parquet tables.

Jobs read ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id, embedding), ``pages``
(page_id, url, html) or ``conversations`` (conv_id, turn, role, text), and return a compact report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starsieve.llm.chat.formatting import format_conversations, with_text_parts
from starsieve.llm.dedup.embeddings import cluster_embeddings
from starsieve.llm.dedup.simhash import cluster_by_simhash
from starsieve.llm.html.extraction import extract_main_text, fit_block_model
from starsieve.llm.language import identify_languages, fit_language_profiles
from starsieve.llm.licenses.scan import scan_licenses
from starsieve.llm.licenses.templates import FAMILY_NAME_TEMPLATES
from starsieve.llm.mixing import schedule_sources, compute_temperature_weights
from starsieve.llm.packing.sequences import pack_sequences
from starsieve.llm.phrases.collocations import mine_collocations
from starsieve.llm.pieces.coding import encode_texts
from starsieve.llm.pieces.vocabulary import Vocabulary
from starsieve.llm.pii.detector import detect_pii, fit_detector
from starsieve.llm.pii.practice import generate_synthetic_documents
from starsieve.llm.quality.perplexity import evaluate_quality
from starsieve.llm.repair.conversations import plan_repairs, apply_repairs
from starsieve.sources.tables import read_table

TOKENIZER_NAME = "word_bpe_49k.json"
PIECE_MODEL_NAME = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2


def get_default_tokenizer_path(filename: str = TOKENIZER_NAME) -> str:
    """Return the path of a tokenizer file under the ``$TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity of at least 0.9, and keep one per cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash over 3-word shingles is within Hamming distance 3."""
    return cluster_by_simhash(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def with_checksums(packed_df: DataFrame) -> DataFrame:
    """Select the packed output columns and add ``ids_crc32`` for verifying the token ids."""
    return packed_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_bytes) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "padding",
        "token_bytes",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences, ordered by ``doc_id``."""
    docs = read_table(spark, data_dir, "documents")
    packed_df = pack_sequences(
        docs, tokenizer_file or get_default_tokenizer_path(), END_OF_DOCUMENT_ID
    )
    return with_checksums(packed_df).drop("token_bytes")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 3 <=> 1 AS held_out"
    )
    profiles = fit_language_profiles(docs.filter("NOT held_out"))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes.

    The base columns cover literal name matches for the four common license families; ``labels``
    and ``score`` cover all templates.
    """
    build_labels_expr = "array_join(array_sort(array_distinct({}.label)), ',')".format
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .selectExpr(
            "*",
            f"filter(spans, span -> span.template < {len(FAMILY_NAME_TEMPLATES)}) AS base",
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "bigint(array_min(base.start)) AS first_word",
            "bigint(array_max(base.start)) AS last_word",
            f"{build_labels_expr('base')} AS base_labels",
            f"{build_labels_expr('spans')} AS labels",
            "coalesce(array_max(spans.score), 0D) AS score",
        )
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text, with a loss mask over the assistant turns."""
    return format_conversations(
        with_text_parts(read_table(spark, data_dir, "conversations"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_model(pages)).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document as ``kind:start:end``.

    The counts and hash cover only spans confirmed by their format; ``spans`` also includes those
    detected by the classifier.
    """
    docs = read_table(spark, data_dir, "documents")
    build_spans_expr = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')".format
    return (
        detect_pii(docs, fit_detector(generate_synthetic_documents(spark)))
        .selectExpr("doc_id", "spans", "filter(spans, span -> span.certain) AS base")
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
                for kind in ("email", "ip", "card", "phone")
            ),
            f"sha2({build_spans_expr('base')}, 256) AS base_sha256",
            f"{build_spans_expr('spans')} AS spans",
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject documents that are short, repetitive or perplexity outliers for their language."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a temperature-weighted source mix, and flag those used."""
    docs = read_table(spark, data_dir, "documents")
    schedule = schedule_sources(
        docs, compute_temperature_weights(docs), carry=["doc_id", "source"]
    )
    return schedule.select("document.*", *schedule.drop("document").columns)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's 2- to 5-word collocations by association strength."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair conversations with minimum-cost edits so that user and assistant turns alternate."""
    turns = read_table(spark, data_dir, "conversations")
    return apply_repairs(turns, plan_repairs(turns))


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece, hashing the token ids and decoded text."""
    vocabulary = Vocabulary.read(
        model_file or get_default_tokenizer_path(PIECE_MODEL_NAME)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary, decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


JOBS = (
    embedding_duplicates,
    simhash_duplicates,
    document_licenses,
    packed_sequences,
    document_languages,
    formatted_conversations,
    page_texts,
    personal_data,
    document_quality,
    source_mix,
    phrase_collocations,
    repaired_conversations,
    piece_round_trip,
)
