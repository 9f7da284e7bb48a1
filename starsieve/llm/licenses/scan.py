"""Licence scanning by k-gram matching and diagonal voting, in pure Spark SQL.

Each word k-gram in a document is hashed and joined to the template k-grams. A match votes for its
*diagonal*: the word position in the document minus the position in the template. All matches from
a verbatim copy fall on one diagonal, while an inserted or deleted word shifts the later matches to
an adjacent one. Nearby diagonals are therefore merged before a span is verified.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, expr, inline, size, xxhash64

from starsieve.functions.text import nested_literal, quoted
from starsieve.llm.expressions import extract_lowercase_words, text_or_empty
from starsieve.llm.licenses.templates import DEFAULT_TEMPLATES, Template

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_WORDS = 500_000

# Licence names can be as short as two words. For notices, bigrams would often match by chance.
_NAME_GRAM, _NOTICE_GRAM = 2, 3
_KGRAMS_SCHEMA = (
    "array<struct<template: int, label: string, exact: boolean, template_words: int, "
    "place: int, gram: array<string>>>"
)


def _build_template_kgrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Return one row per template k-gram, with its ``hash`` as the join key."""
    kgrams = []
    for template_id, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        k = _NAME_GRAM if template.exact else _NOTICE_GRAM
        if len(words) < k:
            raise ValueError(f"the template {template.text!r} needs at least {k} words")
        metadata = {
            "template": template_id,
            "label": template.label,
            "exact": template.exact,
        }
        kgrams += [
            {
                **metadata,
                "template_words": len(words),
                "place": i,
                "gram": words[i : i + k],
            }
            for i in range(len(words) - k + 1)
        ]
    if len(kgrams) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates may hold at most {MAX_TEMPLATE_WORDS} words")
    kgrams_df = spark.range(1, numPartitions=1).select(
        inline(nested_literal(kgrams, _KGRAMS_SCHEMA))
    )
    return kgrams_df.withColumn("hash", xxhash64("gram"))


def _match_kgrams(words_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Join document k-grams to template k-grams, keeping each document's first position always."""
    hash_exprs = ", ".join(
        f"xxhash64({', '.join(f'get(words, position + {offset})' for offset in range(k))})"
        for k in (_NAME_GRAM, _NOTICE_GRAM)
    )
    kgrams_df = words_df.selectExpr(
        "doc_id", "words", "posexplode_outer(words) AS (position, word)"
    ).selectExpr(
        "doc_id",
        "words",
        "position",
        f"posexplode(array({hash_exprs})) AS (is_notice, hash)",
    )
    words_match = expr(
        "exact = (is_notice = 0) AND slice(words, position + 1, size(gram)) = gram"
    )
    return (
        kgrams_df.join(
            broadcast(templates_df),
            (kgrams_df["hash"] == templates_df["hash"]) & words_match,
            "left",
        )
        .filter("template IS NOT NULL OR coalesce(position, 0) = 0")
        .withColumns({"n_words": size("words"), "k": size("gram")})
    )


def _verify_spans(
    matches_df: DataFrame, max_drift: int, min_coverage: float
) -> DataFrame:
    """Return one row per band of nearby diagonals, with a ``span`` if it matches the template."""
    group_keys = ["doc_id", "template", "label", "exact", "template_words", "k"]
    diagonal_window = "OVER (PARTITION BY doc_id, template ORDER BY diagonal)"
    covered_positions = (
        "array_distinct(flatten(transform(places, at -> sequence(at, at + k - 1))))"
    )
    return (
        matches_df.repartition("doc_id")
        .groupBy(*group_keys, expr("position - place AS diagonal"))
        .agg(F.max("n_words").alias("n_words"), collect_set("place").alias("votes"))
        .withColumn(
            "opens",
            expr(f"exact OR diagonal - lag(diagonal) {diagonal_window} > {max_drift}"),
        )
        .withColumn("band", expr(f"count_if(opens) {diagonal_window}"))
        .groupBy(*group_keys, "band")
        .agg(
            expr("max(n_words) AS n_words"),
            expr("array_distinct(flatten(collect_list(votes))) AS places"),
            expr("min(diagonal + array_min(votes)) AS start"),
            expr("max(diagonal + array_max(votes) + k) AS stop"),
        )
        .withColumn(
            "score",
            expr(f"size({covered_positions}) / greatest(template_words, stop - start)"),
        )
        .selectExpr(
            "doc_id",
            "n_words",
            f"""IF(IF(exact, size(places) = template_words - k + 1, score >= {min_coverage}),
                struct(start, stop, template, label, score), NULL) AS span""",
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    max_drift: int = 8,
    min_coverage: float = 0.6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and sorted ``spans`` that match a template.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A span has
    zero-based word offsets ``start`` and ``stop`` (exclusive), the ``template`` index and
    ``label``, and a ``score``: the number of matched words divided by the longer of the template
    and the span. Exact templates must match in full. Others must reach ``min_coverage`` on
    diagonals at most ``max_drift`` apart. Only matches are shuffled, never text.

    Null or empty text has no words and no spans. Rows with the same id, including null, are merged
    into one result. Other columns are ignored, and empty input gives an empty result.
    """
    words_df = docs.selectExpr(
        f"{quoted(id_column)} AS doc_id",
        f"{extract_lowercase_words(text_or_empty(text_column), WORD_PATTERN)} AS words",
    )
    matches_df = _match_kgrams(
        words_df, _build_template_kgrams(docs.sparkSession, templates)
    )
    return (
        _verify_spans(matches_df, max_drift, min_coverage)
        .groupBy("doc_id")
        .agg(
            expr("bigint(max(n_words)) AS n_words"),
            expr("sort_array(collect_list(span)) AS spans"),
        )
    )
