"""DataFrame helpers for skew-resistant joins, hash bucketing and bounded sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from starsieve.workspace import get_shuffle_partitions

_HASH_RANGE = 1 << 62


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``df``, whose keys may be skewed, to a lookup table with one row per join key.

    Rows are salted by the hash of ``spread_by``. Each lookup row is replicated only to the salts
    that occur for its key, so rare keys add little or no replication.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    replicated_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def group_by_hash_bucket(df: DataFrame, key: str, min_buckets: float) -> GroupedData:
    """Hash ``key`` into at least ``min_buckets`` groups, and at least two per shuffle partition."""
    num_buckets = max(
        math.ceil(min_buckets), 2 * get_shuffle_partitions(df.sparkSession)
    )
    return df.withColumn("_bucket", pmod(xxhash64(key), lit(num_buckets))).groupBy(
        "_bucket"
    )


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` rows by the hash of ``key``, independent of partitioning.

    The input is first filtered to a small multiple of ``sample_size`` to keep the final sort cheap.
    """
    fraction = min((2 * sample_size + 100) / max(df.count(), 1), 1.0)
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(sample_size)
    )
