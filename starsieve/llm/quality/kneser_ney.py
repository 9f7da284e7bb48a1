"""Per-language interpolated modified Kneser-Ney models over UTF-8 bytes, trained with Spark.

Each n-gram is packed into an integer, so its context and suffixes are extracted with bit shifts and
masks. The model has two kinds of entries: the discounted probability (*share*) of each n-gram given
its context, and the *backoff* weight of each context. An entry's key is its language hash XORed
with its kind, order and bytes, computed identically in Spark and NumPy. Entries are stored as
arrays sorted by key. No pruning or sampling is applied.

The arrays are sharded by language and the last two bytes of the context, so an n-gram can be scored
from a single shard. The few entries with shorter contexts are replicated to every shard that may
need them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from starsieve.llm.arrays import (
    get_bytes_and_offsets,
    list_values,
    iter_text_chunks,
    to_list_array,
)
from starsieve.workspace import broadcast_if_small, materialize, release, ship_package

DEFAULT_ORDER = 5
SHARD_ENTRIES = 1 << 18
COST_UNIT = 2.0**-16
CHUNK_BYTES = 2 << 20

# Start- and end-of-text markers. These two bytes never occur in valid UTF-8.
_START, _END = 0xFF, 0xFE
_ALPHABET_SIZE = 256
_SHARE, _BACKOFF = 0, 1
_MAX_ORDER = 7


def _make_key_prefix(kind: int, order: int) -> int:
    return (2 * order + kind) << 56


def _ngram_mask(order: int) -> int:
    return (1 << 8 * order) - 1


def ngram_shard_ids(language: int, grams: np.ndarray, n_shards: int) -> np.ndarray:
    """Map n-grams to shards by language, the last context byte and 4 bits of the preceding byte."""
    return (language % n_shards + (grams >> 8 & 0xFFF)) % n_shards


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-text marker, and their count per text."""
    prefix, suffix, separator = (
        pa.scalar(bytes(marker), pa.large_binary())
        for marker in ([_START] * 7, [_END], [])
    )
    padded = pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_binary()), suffix, separator
    )
    data, offsets = get_bytes_and_offsets(padded)
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    return (
        windows.astype(np.int64)[data[7:] != _START] & _ngram_mask(order),
        np.diff(offsets) - 7,
    )


def split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for language in batch["language"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


@dataclass(frozen=True, eq=False)
class SortedArrayShard:
    """An in-memory model shard of sorted keys and their values, queried by binary search."""

    order: int
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, order: int, rows: Sequence[pa.RecordBatch]) -> SortedArrayShard:
        """Build a shard by merging stored rows of ``keys`` and ``values``."""
        keys, values = (
            np.concatenate(
                [np.zeros(0, dtype), *(list_values(row[name]) for row in rows)]
            )
            for name, dtype in (("keys", np.int64), ("values", np.float32))
        )
        sort_indices = keys.argsort(kind="stable")
        return cls(order, keys[sort_indices], values[sort_indices])

    def costs(self, language: int, grams: np.ndarray) -> np.ndarray:
        """Return the bit cost of each n-gram's last byte, in integer multiples of ``COST_UNIT``."""
        probs = np.full(len(grams), 1 / _ALPHABET_SIZE)
        for order in range(1, self.order + 1):
            suffixes = grams & _ngram_mask(order)
            discounted_probs = self._find(
                suffixes ^ (language ^ _make_key_prefix(_SHARE, order)), 0
            )
            backoffs = self._find(
                suffixes >> 8 ^ (language ^ _make_key_prefix(_BACKOFF, order)), 1
            )
            probs = discounted_probs + backoffs * probs
        return np.rint(-np.log2(probs) / COST_UNIT).astype(np.int64)

    def _find(self, keys: np.ndarray, default: float) -> np.ndarray:
        result = np.full(len(keys), float(default))
        # Keys with the same language, kind and order are contiguous, which narrows the search.
        low, high = np.searchsorted(self.keys, [keys.min(), keys.max()])
        if len(candidates := self.keys[low : high + 1]):
            indices = np.minimum(np.searchsorted(candidates, keys), len(candidates) - 1)
            np.copyto(
                result, self.values[low + indices], where=candidates[indices] == keys
            )
        return result


@dataclass(frozen=True)
class KneserNeyModel:
    """A model materialized as sorted arrays in a table of ``shard``, ``keys`` and ``values``."""

    order: int
    n_shards: int
    arrays: DataFrame


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, pre-aggregating each batch before the shuffle."""
    if not 2 <= order <= _MAX_ORDER:
        raise ValueError(f"order must lie between 2 and {_MAX_ORDER}")
    ship_package(texts.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, rows in split_by_language(batch):
                chunk_counts = [
                    np.unique(extract_byte_ngrams(chunk, order)[0], return_counts=True)
                    for chunk in iter_text_chunks(rows["text"], CHUNK_BYTES)
                ]
                grams, counts = map(np.concatenate, zip(*chunk_counts, strict=True))
                grams, inverse = np.unique(grams, return_inverse=True)
                totals = np.bincount(inverse, counts).astype(np.int64)
                languages = np.full(len(grams), language)
                yield pa.record_batch(
                    {"language": languages, "gram": grams, "n": totals}
                )

    partial_counts = texts.select("language", "text").mapInArrow(
        count_partition, "language long, gram long, n long"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def _add_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order continuation counts: the number of distinct bytes preceding each n-gram."""
    left_extensions = counts.selectExpr(
        "language", "gram", f"explode(sequence(1, {order - 1})) AS order"
    ).selectExpr(
        "language", "order", "gram & (shiftleft(1L, 8 * order + 8) - 1) AS longer"
    )
    continuations = (
        left_extensions.distinct()
        .groupBy(
            "language", "order", expr("longer & (shiftleft(1L, 8 * order) - 1) AS gram")
        )
        .agg(count("*").alias("n"))
    )
    return counts.withColumn("order", lit(order)).unionByName(continuations)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate Chen and Goodman's ``discounts`` for counts of 1, 2 and 3+, per language and order.

    Falls back to half the count when the data is too sparse for an estimate in ``(0, count)``.
    """
    ratio = "try_divide(n1, n1 + 2 * n2)"
    estimates = {
        n: f"{n} - {n + 1} * {ratio} * try_divide(n{n + 1}, n{n})" for n in (1, 2, 3)
    }
    discounts = (
        f"IF({d} > 0 AND {d} < {n}, {d}, {n / 2}D)" for n, d in estimates.items()
    )
    return (
        counts.groupBy("language", "order")
        .agg(*(expr(f"count_if(n = {n}) AS n{n}") for n in (1, 2, 3, 4)))
        .selectExpr("language", "order", f"array({', '.join(discounts)}) AS discounts")
    )


def _pack_shard_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards, sizes = np.unique(batch["shard"], return_counts=True)
        keys, values = (
            to_list_array(batch[name].to_numpy(), sizes) for name in ("key", "value")
        )
        yield pa.record_batch({"shard": shards, "keys": keys, "values": values})


def _target_shards_sql(n_shards: int) -> str:
    """Build SQL for an entry's target shards: ``ngram_shard_ids`` of all its left extensions."""
    return f"""array_distinct(transform(
        CASE order
            WHEN 1 THEN sequence(0, {min(n_shards - 1, 0xFFF)})
            WHEN 2 THEN sequence(shiftright(gram, 8), {0xFFF}, {0x100})
            ELSE array(shiftright(gram, 8) & {0xFFF})
        END,
        context -> (pmod(language, {n_shards}) + context) % {n_shards}
    ))"""


def train_kneser_ney(texts: DataFrame, order: int = DEFAULT_ORDER) -> KneserNeyModel:
    """Train a model per ``language`` (a 64-bit hash) on the ``text`` of every row."""
    ngram_counts = materialize(count_ngrams(texts, order))
    model = estimate_kneser_ney(ngram_counts, order)
    release(ngram_counts)
    return model


def estimate_kneser_ney(ngram_counts: DataFrame, order: int) -> KneserNeyModel:
    """Estimate a model from the materialized output of ``count_ngrams``."""
    counts = materialize(_add_continuation_counts(ngram_counts, order))
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    # Use an odd shard count so that every context bit in the shard key affects the assignment.
    n_shards = max(math.ceil(counts.count() / SHARD_ENTRIES), parallelism) | 1
    discounts = materialize(_estimate_discounts(counts))
    # Window partitions are bounded: a context has at most one row per possible next byte.
    context_window = "OVER (PARTITION BY language, order, shiftright(gram, 8))"
    key_prefix_sql = "language ^ shiftleft(2L * order + {}, 56)".format
    entries = (
        counts.join(broadcast_if_small(discounts), ["language", "order"])
        .withColumn("discount", expr("discounts[int(least(n, 3)) - 1]"))
        .selectExpr(
            f"{key_prefix_sql(_SHARE)} ^ gram AS gram_key",
            f"{key_prefix_sql(_BACKOFF)} ^ shiftright(gram, 8) AS context_key",
            f"float((n - discount) / sum(n) {context_window}) AS share",
            f"float(sum(discount) {context_window} / sum(n) {context_window}) AS backoff",
            f"gram = min(gram) {context_window} AS is_first",
            f"{_target_shards_sql(n_shards)} AS shards",
        )
        .selectExpr(
            "shards",
            "stack(2, gram_key, share, IF(is_first, context_key, NULL), backoff) AS (key, value)",
        )
        .filter("key IS NOT NULL")
        .selectExpr("explode(shards) AS shard", "key", "value")
        .sortWithinPartitions("shard", "key")
    )
    arrays = materialize(
        entries.mapInArrow(
            _pack_shard_arrays, "shard long, keys array<long>, values array<float>"
        )
    )
    release(counts, discounts)
    return KneserNeyModel(order, n_shards, arrays)
