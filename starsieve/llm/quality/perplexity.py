"""Document quality filtering based on text statistics and per-language perplexity bounds.

Gibberish and wrong-language text have higher perplexity than a language's typical documents, while
boilerplate and repetitive text have lower perplexity, so both an upper and a lower bound apply.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct, expr, lit

from starsieve.functions.numbers import double_literal
from starsieve.functions.text import quoted
from starsieve.llm.expressions import text_or_empty
from starsieve.llm.frames import salted_left_join
from starsieve.llm.quality.counts import COUNT_COLUMNS
from starsieve.llm.quality.kneser_ney import (
    DEFAULT_ORDER,
    KneserNeyModel,
    count_ngrams,
    estimate_kneser_ney,
)
from starsieve.llm.quality.scoring import compute_text_metrics
from starsieve.workspace import broadcast_if_small, materialize, release

_HISTOGRAM_BIN_WIDTH = 0.001

# The top bit of a language hash identifies the cross-fitting fold. A key with no other bits set
# denotes that fold pooled across all languages.
_FOLD_BIT_SQL = "shiftleft(1L, 63)"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    The basic rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of
    them in repeated windows. A language's bounds extend ``below`` and ``above`` interquartile
    ranges (IQRs) beyond the quartiles of its log perplexities. The IQR is floored at ``min_spread``
    bits per byte. Otherwise, among very similar documents, one foreign-language line or long number
    could push a valid text out of bounds. A much higher floor admits partially garbled texts.

    Symbol spam that is common in the training corpus does not have high perplexity, so a text
    within bounds must also satisfy ``max_symbols_per_word``.

    A model requires ``min_model_bytes`` of training text, and bounds require ``min_band_texts``
    texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    below: float = 3.0
    above: float = 5.0
    min_spread: float = 0.1
    max_symbols_per_word: float = 0.1
    min_model_bytes: int = 10_000
    min_band_texts: int = 8


def select_language_texts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Select ``doc_id``, ``text`` and the hashed ``language``. Null counts as its own language."""
    return docs.selectExpr(
        f"{quoted(id_column)} AS doc_id",
        f"xxhash64(string({quoted(lang_column)})) AS language",
        f"make_valid_utf8({text_or_empty(text_column)}) AS text",
    )


def _cross_fit_models(
    texts: DataFrame, rules: QualityRules
) -> tuple[DataFrame, KneserNeyModel]:
    """Train a model per language and fold, and rekey each text to the opposite fold's model.

    If that fold has too little text, fall back to the opposite fold pooled across all languages.
    """
    fold_key = expr(f"language & ~{_FOLD_BIT_SQL} | shiftleft(xxhash64(text), 63)")
    texts_by_fold = texts.withColumn("language", fold_key)
    fold_counts = materialize(count_ngrams(texts_by_fold, DEFAULT_ORDER))
    fold_sizes = materialize(
        fold_counts.groupBy("language").agg(expr("sum(n) AS size"))
    )
    fold_mapping = fold_sizes.filter(f"size >= {rules.min_model_bytes}").selectExpr(
        f"language ^ {_FOLD_BIT_SQL} AS language", "language AS other"
    )
    counts = fold_counts
    if not fold_sizes.join(fold_mapping, "language", "left_anti").isEmpty():
        pooled_counts = fold_counts.groupBy(
            expr(f"language & {_FOLD_BIT_SQL}"), "gram"
        ).agg(F.sum("n"))
        counts = fold_counts.union(pooled_counts)
    model = estimate_kneser_ney(counts, DEFAULT_ORDER)
    release(fold_counts)
    joined = texts_by_fold.join(broadcast_if_small(fold_mapping), "language", "left")
    return (
        joined.selectExpr(
            "doc_id", f"nvl(other, ~language & {_FOLD_BIT_SQL}) language", "text"
        ),
        model,
    )


def _compute_perplexity_bounds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute ``low`` and ``high`` bits per byte for each language from a histogram of its texts."""
    language_window = "OVER (PARTITION BY language {})".format
    iqr_sql = f"greatest(upper - lower, {rules.min_spread!r}D)"
    return (
        metrics.groupBy(
            "language", expr(f"bigint(bits / {_HISTOGRAM_BIN_WIDTH}D) AS step")
        )
        .agg(countDistinct("content").alias("n"))
        .selectExpr(
            "*",
            f"sum(n) {language_window('ORDER BY step')} / sum(n) {language_window('')} AS share",
        )
        .groupBy("language")
        .agg(
            expr(
                f"min(IF(share >= 0.25, step, NULL)) * {_HISTOGRAM_BIN_WIDTH}D AS lower"
            ),
            expr(
                f"min(IF(share >= 0.75, step + 1, NULL)) * {_HISTOGRAM_BIN_WIDTH}D AS upper"
            ),
            expr("sum(n) AS n_texts"),
        )
        .selectExpr(
            "language",
            "n_texts",
            f"lower - {rules.below!r}D * {iqr_sql} AS low",
            f"upper + {rules.above!r}D * {iqr_sql} AS high",
        )
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``reason`` per row.

    ``reason`` is set only for rejected rows. ``perplexity`` is per byte, and ``min_perplexity`` and
    ``max_perplexity`` are the inclusive bounds for the row's language, computed from all distinct
    texts that pass the basic rules.

    If no ``model`` is given, one is trained on all of ``docs``. A model assigns low perplexity to
    its own training data, even gibberish, so each language is then split into two folds, with
    duplicates in the same fold. Each fold is scored by the other fold's model and has its own
    bounds. A language with too little data falls back to the model or bounds pooled across all
    languages.

    Null text is treated as empty and so fails the basic rules. Rows with a null language are
    treated as a separate language. Duplicate rows get the same result, other columns are ignored,
    and empty input produces empty output.
    """
    texts = select_language_texts(docs, id_column, text_column, lang_column)
    if model is None:
        texts, model = _cross_fit_models(texts, rules)
    base_failed_sql = (
        f"n_words < {rules.min_words} "
        f"OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    metrics = materialize(
        compute_text_metrics(texts, model).withColumn(
            "base_failed", expr(base_failed_sql)
        )
    )
    passing = metrics.filter("NOT base_failed")
    has_language_bounds = (
        f"language & ~{_FOLD_BIT_SQL} != 0 AND n_texts >= {rules.min_band_texts}"
    )
    language_bounds = _compute_perplexity_bounds(passing, rules).filter(
        has_language_bounds
    )
    pooled_bounds = _compute_perplexity_bounds(
        passing.withColumn("language", lit(0)), rules
    ).first()
    bound_columns = {
        bound: expr(
            f"nvl({bound}, {double_literal(pooled_bounds and pooled_bounds[bound])})"
        )
        for bound in ("low", "high")
    }
    reason_sql = f"""CASE
        WHEN base_failed THEN 'basic_rules'
        WHEN bits > high THEN 'high_perplexity'
        WHEN bits < low THEN 'low_perplexity'
        WHEN n_symbols > {rules.max_symbols_per_word!r}D * n_words THEN 'symbols'
    END"""
    with_bounds = salted_left_join(
        metrics, language_bounds, ["language"], spread_by="doc_id"
    ).withColumns(bound_columns)
    return with_bounds.selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        f"{reason_sql} IS NULL AS kept",
        f"{reason_sql} AS reason",
        "pow(2, bits) AS perplexity",
        "pow(2, low) AS min_perplexity",
        "pow(2, high) AS max_perplexity",
    )
