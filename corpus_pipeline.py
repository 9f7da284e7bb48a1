"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All but the last preserve the input columns. Every stage processes full texts of any length, is
unaffected by extra columns, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starsieve.llm.dedup.simhash import drop_near_duplicates
from starsieve.llm.jobs import (
    END_OF_DOCUMENT_ID,
    get_default_tokenizer_path,
    with_checksums,
)
from starsieve.llm.language import fit_and_filter_languages
from starsieve.llm.mixing import (
    select_mixed_documents,
    schedule_sources,
    compute_temperature_weights,
)
from starsieve.llm.packing.sequences import pack_sequences, get_storage_sort_keys
from starsieve.llm.pii.detector import fit_detector, redact_pii
from starsieve.llm.pii.practice import generate_synthetic_documents
from starsieve.sources.tables import read_table
from starsieve.workspace import materialize, release


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training but still
    classified; if no row has a language label, all texts containing a letter are kept. Duplicate
    rows are kept or dropped together, and ties between languages are broken by name.
    """
    return fit_and_filter_languages(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping one per cluster of similar fingerprints.

    The document with the smallest id is kept, and duplicate rows collapse to one. Null and empty
    texts have a fingerprint of zero, so they form a single cluster. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute ``n_chars``.

    All rows, including duplicates, are kept and processed independently. Null and empty texts are
    unchanged, and overlapping spans are replaced together.
    """
    redacted_df = redact_pii(docs, fit_detector(generate_synthetic_documents(spark)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights, downsampling the large sources.

    A null source is treated as its own source, and null text as empty. Duplicate rows are all
    scheduled, and ties between deadlines are broken by source name.
    """
    return select_mixed_documents(
        schedule_sources(docs, compute_temperature_weights(docs))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequence pieces, in the order written by the mixing stage.

    A null or empty text produces only the end-of-document token. Duplicate rows and rows with a
    null id are all packed.
    """
    pieces_df = pack_sequences(
        docs,
        get_default_tokenizer_path(),
        END_OF_DOCUMENT_ID,
        order_by=get_storage_sort_keys(),
    )
    return with_checksums(pieces_df)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
