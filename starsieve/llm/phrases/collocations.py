"""Collocation mining: rank frequent phrases by lift over their constituent parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starsieve.llm.frames import salted_left_join
from starsieve.llm.phrases.mining import mine_frequent_phrases
from starsieve.workspace import get_shuffle_partitions

_RANK_ORDER_BY = "ORDER BY score DESC, a DESC, phrase"


def lift_score(a: str, n: str, left: str, right: str) -> str:
    """Return SQL for ``floor(1000 * a * n / (left * right))``, exact for counts up to 17 digits."""
    a, n, left, right = (
        f"CAST({count} AS decimal(17))" for count in (a, n, left, right)
    )
    return f"(1000 * {a} * {n}) DIV ({left} * {right})"


def _drop_subsumed_phrases(phrases: DataFrame, threshold_percent: int) -> DataFrame:
    """Drop phrases contained in a longer one with at least ``threshold_percent`` of their count.

    Counts never increase as a phrase grows, so only one-word extensions need to be checked.
    """
    extension_counts = (
        phrases.filter("size(words) > 2")
        .selectExpr("size(words) - 1 AS length", "explode(part_ids) AS id", "count")
        .groupBy("length", "id")
        .agg(F.max("count").alias("inside"))
    )
    return (
        phrases.selectExpr("*", "size(words) AS length")
        .join(extension_counts.hint("merge"), ["length", "id"], "left")
        .filter(f"inside IS NULL OR 100 * inside < {int(threshold_percent)} * count")
    )


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
    absorbed_percent: int = 100,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language: lang, rank, phrase, a, l, r, n, score.

    Texts are ASCII-lowercased, split into segments at ``.,;:!?`` and line breaks, and then into
    words at spaces and tabs. ``n`` is the language's word count, and ``a`` is the number of
    occurrences of the phrase within segments, including overlaps. Each split of the phrase into two
    parts with counts ``l`` and ``r`` scores ``floor(1000 * a * n / (l * r))``. The minimum score is
    used, with ties broken by the earliest split. A phrase is dropped if a longer frequent phrase
    containing it has at least ``absorbed_percent`` of its count. Phrases are ranked by descending
    score, then by descending ``a``, then in byte order.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are each counted,
    texts may have any length, and other columns are ignored. The result is empty if no phrase is
    frequent.
    """
    phrases, word_totals = mine_frequent_phrases(docs, min_count, max_words, text, lang)
    candidates = _drop_subsumed_phrases(
        phrases.filter("size(words) > 1"), absorbed_percent
    )
    split_scores = f"""transform(first_parts, (l, k) -> struct(
        {lift_score("count", "n", "l", "last_parts[k]")} AS score, k, l, last_parts[k] AS r
    ))"""
    # Phrases may be skewed to one language, so take the top-k per salt before the final ranking.
    salt = f"pmod(xxhash64(phrase), {get_shuffle_partitions(docs.sparkSession)})"
    return (
        salted_left_join(candidates, word_totals, ["lang"], "id")
        .selectExpr(
            "lang",
            "n",
            "count AS a",
            "array_join(words, ' ') phrase",
            f"array_min({split_scores}) cut",
        )
        .selectExpr("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY lang, {salt} {_RANK_ORDER_BY}) AS rank",
        )
        .filter(col("rank") <= top)
        .withColumn(
            "rank",
            expr(f"bigint(row_number() OVER (PARTITION BY lang {_RANK_ORDER_BY}))"),
        )
        .filter(col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
