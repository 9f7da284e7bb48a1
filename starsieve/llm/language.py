"""Language identification with hyperdimensional computing.

Each letter maps to a random bipolar (+1/-1) vector. A trigram vector *binds* its letter vectors:
each is rotated by its position, then they are multiplied element-wise. A text profile *bundles*
(sums) the text's trigram vectors, and a language prototype does the same over all training texts
in that language. The predicted language is the one whose prototype has the highest cosine
similarity to the text profile.

Trigrams are weighted by the square root of their count so that frequent ones do not dominate.
Weights are rounded to integers, which makes the sums independent of partitioning.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, struct

from starsieve.functions.text import quoted
from starsieve.llm.arrays import (
    factorize,
    list_values,
    lengths_to_parent_indices,
    release_memory,
    splitmix64,
    iter_text_chunks,
)
from starsieve.llm.expressions import text_or_empty
from starsieve.workspace import collect_bounded, materialize, ship_package

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_CODE_POINT_BITS = 21
_CHUNK_BYTES = 1 << 20
_CHUNK_TEXTS = 512
_TRIGRAM_BATCH_SIZE = 2048
_NUM_LENGTH_BUCKETS = 64


@cache
def _build_letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: lowercase form (0 unless a letter or mark) and is-letter."""
    lowercase = np.zeros(sys.maxunicode + 1, np.int32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for code in range(sys.maxunicode + 1):
        if (category := unicodedata.category(chr(code))[0]) in "LM":
            lowercase[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category == "L",
            )
    return lowercase, is_letter


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram centred on each letter, packed into an int64, and its text's index."""
    lowercase, is_letter = _build_letter_tables()
    codes = np.frombuffer(
        " ".join(["", *texts.to_pylist(), " "]).encode("utf-32-le"), "<u4"
    )
    symbols = lowercase[codes].astype(np.int64)
    mask = is_letter[codes[1:-1]]
    packed = (
        symbols[:-2] << 2 * _CODE_POINT_BITS
        | symbols[1:-1] << _CODE_POINT_BITS
        | symbols[2:]
    )
    return (
        packed[mask],
        lengths_to_parent_indices(pc.utf8_length(texts).to_numpy() + 1)[mask],
    )


def _counts_to_weights(counts: np.ndarray) -> np.ndarray:
    return np.rint(4 * np.sqrt(counts))


@dataclass(frozen=True)
class HypervectorSpace:
    """Random letter vectors, derived from the seed so that no alphabet has to be stored."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 256 or self.dimensions % 64:
            raise ValueError("dimensions must be a multiple of 64, and at least 256")

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return a bipolar vector per trigram. Signs are bit-packed, so multiplication is XOR."""
        salts = splitmix64(np.arange(self.dimensions // 64) + (self.seed << 32))
        bits = np.zeros((len(trigrams), len(salts)), np.uint64)
        for position in range(3):
            letters = (
                trigrams >> position * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
            )
            bits ^= np.roll(
                splitmix64(letters.astype(np.uint64)[:, None] ^ salts), position, axis=1
            )
        return 1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Return a profile vector per text, all zeros if the text has no letters."""
        return self.profiles_and_lengths(texts)[0]

    def profiles_and_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's profile and its length, measured as 2 * log2(distinct trigrams).

        Repeating a passage does not raise a text's similarity to its language, so it should not
        increase the length either.
        """
        trigrams, text_indices = _extract_trigrams(texts)
        unique_trigrams, trigram_ids = factorize(trigrams)
        pair_ids, counts = np.unique(
            trigram_ids * np.int64(len(texts)) + text_indices, return_counts=True
        )
        profiles = np.zeros((len(texts), self.dimensions), np.float32)
        for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
            vectors = self.bind(
                unique_trigrams[start : start + _TRIGRAM_BATCH_SIZE]
            ).astype(np.float32)
            weights = np.zeros((len(vectors), len(texts)), np.float32)
            offset = start * len(texts)
            batch_slice = slice(
                *np.searchsorted(pair_ids, [offset, offset + weights.size])
            )
            weights.ravel()[pair_ids[batch_slice] - offset] = _counts_to_weights(
                counts[batch_slice]
            )
            profiles += weights.T @ vectors
        return profiles, 2 * np.log2(
            np.bincount(pair_ids % len(texts), minlength=len(texts)).clip(1)
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float64)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """Fitted model with one unit-length prototype row for each of the sorted ``languages``.

    ``calibrate_languages`` adds ``thresholds``: a row per language and a column per length bucket.
    """

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray
    thresholds: np.ndarray | None = None

    @property
    def chance_score(self) -> float:
        """Noise floor: four standard deviations of the cosine of profiles sharing no trigrams."""
        return 4 / math.sqrt(self.space.dimensions)

    def _cosines(self, profiles: np.ndarray) -> np.ndarray:
        # Column 0 is the "undetermined" fallback, chosen only for a zero profile or an empty model.
        fallback = np.where(profiles.any(axis=1), -np.inf, 0)
        return np.column_stack(
            [fallback, (_normalize_rows(profiles) @ self.prototypes.T).round(9)]
        )

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return a struct of the predicted ``lang`` and its ``score`` for each text."""
        cosines = self._cosines(self.space.profiles(texts))
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            cosines.argmax(axis=1)
        )
        scores = pa.array(cosines.max(axis=1).clip(0, 1))
        return pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])

    def assess(self, texts: pa.Array, labels: pa.Array) -> pa.Array:
        """Compute the metrics for calibration and filtering, profiling each text only once.

        Each struct holds the index of the ``best`` language, its ``score``, the text's ``length``,
        and ``own_score``, the score for the labelled language. ``own_score`` is null if the label
        is not in the model or the text has no letters.
        """
        profiles, lengths = self.space.profiles_and_lengths(texts)
        cosines = self._cosines(profiles)
        label_ids = (
            pc.index_in(labels, pa.array(self.languages, labels.type))
            .fill_null(-1)
            .to_numpy()
        )
        null_mask = (label_ids < 0) | ~profiles.any(axis=1)
        columns = {
            "best": cosines.argmax(axis=1) - 1,
            "score": cosines.max(axis=1).clip(0, 1),
            "length": lengths,
            "own_score": pa.array(
                cosines[np.arange(len(label_ids)), label_ids + 1], mask=null_mask
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def accepts(self, assessments: pa.Array) -> pa.Array:
        """Return whether each text scores above chance and above its best language's threshold."""
        best_ids, scores, lengths, _ = (
            field.to_numpy(False) for field in assessments.flatten()
        )
        is_known = scores > self.chance_score
        if self.thresholds is not None:
            for language_id in np.unique(best_ids[is_known]):
                mask = best_ids == language_id
                thresholds = self.thresholds[language_id]
                is_known[mask] &= scores[mask] > np.interp(
                    lengths[mask], np.arange(len(thresholds)), thresholds
                )
        return pa.array(is_known)

    def knows(self, texts: pa.Array) -> pa.Array:
        return self.accepts(self.assess(texts, pa.nulls(len(texts), pa.string())))


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language, batch.filter(pc.equal(batch["lang"], language))
            release_memory()


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            trigrams, counts = pc.value_counts(_extract_trigrams(texts)[0]).flatten()
            labels = pa.repeat(language, len(counts))
            yield pa.record_batch({"lang": labels, "trigram": trigrams, "n": counts})


def _select_labelled_rows(
    docs: DataFrame, text_column: str, lang_column: str
) -> DataFrame:
    return docs.selectExpr(
        f"string({quoted(lang_column)}) AS lang",
        f"{text_or_empty(text_column)} AS text",
    ).filter("lang IS NOT NULL")


def fit_language_profiles(
    docs: DataFrame,
    space: HypervectorSpace = HypervectorSpace(),
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageProfiles:
    """Fit one prototype per language from all labelled rows that contain a letter.

    Rows are not deduplicated. Only the prototypes are collected to the driver, and more than
    ``MAX_LANGUAGES`` raises an error. Empty input gives a model with no prototypes.
    """
    ship_package(docs.sparkSession)

    def sum_trigram_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            total = np.zeros(space.dimensions)
            for start in range(0, len(batch), _TRIGRAM_BATCH_SIZE):
                chunk = batch.slice(start, _TRIGRAM_BATCH_SIZE)
                total += _counts_to_weights(chunk["n"].to_numpy()) @ space.bind(
                    chunk["trigram"].to_numpy()
                )
            labels = pa.repeat(language, len(total))
            axes = np.arange(len(total))
            yield pa.record_batch({"lang": labels, "axis": axes, "total": total})

    prototype_table = collect_bounded(
        _select_labelled_rows(docs, text_column, lang_column)
        .mapInArrow(_count_trigrams, "lang string, trigram long, n long")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(sum_trigram_vectors, "lang string, axis long, total double")
        .groupBy("lang", "axis")
        .agg(F.sum("total").alias("total"))
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(axis, total))).total AS prototype")),
        MAX_LANGUAGES,
    ).sort_by("lang")
    prototypes = list_values(prototype_table["prototype"]).reshape(-1, space.dimensions)
    return LanguageProfiles(
        space, tuple(prototype_table["lang"].to_pylist()), _normalize_rows(prototypes)
    )


def _score_documents(
    docs: DataFrame, profiles: LanguageProfiles, text_column: str, lang_column: str
) -> DataFrame:
    """Return each row as a ``doc`` struct, with its ``lang`` label and its ``assessment``."""
    ship_package(docs.sparkSession)
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    @arrow_udf("best long, score double, length double, own_score double")
    def assess(texts: pa.Array, labels: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES, _CHUNK_TEXTS):
            results.append(broadcast_profiles.value.assess(chunk, labels[: len(chunk)]))
            labels = labels[len(chunk) :]
        release_memory()
        return pa.concat_arrays(results)

    lang = expr(f"string({quoted(lang_column)})")
    assessment = assess.asNondeterministic()(expr(text_or_empty(text_column)), lang)
    return docs.select(struct("*"), lang, assessment).toDF("doc", "lang", "assessment")


def _fit_thresholds(
    scored_df: DataFrame, profiles: LanguageProfiles, min_ratio: float
) -> LanguageProfiles:
    medians = collect_bounded(
        scored_df.filter("assessment.own_score IS NOT NULL").groupBy(
            "lang", expr("rint(assessment.length) AS length")
        )
        # Round the scores so that the exact median needs only a small histogram.
        .agg(expr("median(rint(assessment.own_score * 1000) / 1000) AS score")),
        MAX_LANGUAGES * _NUM_LENGTH_BUCKETS,
    ).sort_by("length")
    buckets = np.arange(_NUM_LENGTH_BUCKETS)
    expected_scores = np.zeros((len(profiles.languages), _NUM_LENGTH_BUCKETS))
    for i, language in enumerate(profiles.languages):
        if language_medians := medians.filter(pc.equal(medians["lang"], language)):
            lengths = language_medians["length"].to_numpy()
            scores = language_medians["score"].to_numpy()
            short_text_scale = 2 ** (np.minimum(buckets - lengths[0], 0) / 4)
            expected_scores[i] = (
                np.interp(buckets, lengths, np.maximum.accumulate(scores))
                * short_text_scale
            )
    return replace(
        profiles, thresholds=min_ratio * expected_scores - profiles.chance_score
    )


def calibrate_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_ratio: float = 0.75,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageProfiles:
    """Fit thresholds from the scores of labelled rows against their own language.

    Rows without letters are ignored. Languages in the same script share many trigrams, and short
    texts score low in any language, so the threshold is ``min_ratio`` times the median score at
    the same length, minus the noise floor of the random vectors. It never decreases with length.
    Below the shortest labelled text, the median is extrapolated in proportion to the square root
    of the trigram count.
    """
    return _fit_thresholds(
        _score_documents(docs, profiles, text_column, lang_column), profiles, min_ratio
    )


def _predict_language(
    docs: DataFrame, profiles: LanguageProfiles, text_column: str
) -> Column:
    ship_package(docs.sparkSession)
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    @arrow_udf("lang string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, _CHUNK_BYTES, _CHUNK_TEXTS)
        return pa.concat_arrays(
            [broadcast_profiles.value.classify(chunk) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so that Spark does not inline it into a filter and run it twice.
    return classify.asNondeterministic()(expr(text_or_empty(text_column)))


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` (cosine similarity, 0 to 1), without a shuffle.

    The prediction uses the full text and no other column. Null texts and texts without letters get
    ``und`` with score 0, as does every text if the model has no languages. Ties are broken by
    language name. Rows are classified independently, so duplicates and empty input need no special
    handling.
    """
    return docs.withColumn(
        "lang_pred", _predict_language(docs, profiles, text_column)
    ).withColumns({"lang_pred": col("lang_pred.lang"), "score": col("lang_pred.score")})


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Return, unchanged, the rows that match a fitted language about as well as its own texts do.

    This relies on the thresholds from ``calibrate_languages``. Without them a text only has to
    score above chance, which distinguishes scripts but not languages. If the model has no
    languages, there is nothing to compare against and every text containing a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(rf"{text_or_empty(text_column)} RLIKE r'\p{{L}}'")
    ship_package(docs.sparkSession)
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    @arrow_udf("boolean")
    def is_known_language(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, _CHUNK_BYTES, _CHUNK_TEXTS)
        mask = pa.concat_arrays(
            [broadcast_profiles.value.knows(chunk) for chunk in chunks]
        )
        release_memory()
        return mask

    return docs.filter(
        is_known_language.asNondeterministic()(expr(text_or_empty(text_column)))
    )


def fit_and_filter_languages(
    docs: DataFrame,
    space: HypervectorSpace = HypervectorSpace(),
    min_ratio: float = 0.75,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Fit and calibrate on ``docs``, then keep the rows that ``filter_known_languages`` would.

    Each text is profiled only once. Rows are materialized with their scores, which are used for
    both calibration and filtering, so no text is shuffled.
    """
    profiles = fit_language_profiles(docs, space, text_column, lang_column)
    if not profiles.languages:
        return filter_known_languages(docs, profiles, text_column)
    scored_df = materialize(_score_documents(docs, profiles, text_column, lang_column))
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        _fit_thresholds(scored_df, profiles, min_ratio)
    )

    @arrow_udf("boolean")
    def passes_threshold(assessments: pa.Array) -> pa.Array:
        return broadcast_profiles.value.accepts(assessments)

    return scored_df.filter(passes_threshold("assessment")).select("doc.*")
