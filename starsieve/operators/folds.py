"""Stratified cross-validation folds and per-fold class weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsieve.operators.ordering import (
    BUCKET_COLUMN,
    bucket_count,
    make_value_bucketizer,
    with_rank,
)
from starsieve.schema import DEFAULT_SEED

# Avoids division by zero in the positive class weight when there are no positives.
POSITIVE_WEIGHT_EPSILON = 1e-9


def with_shuffled_rank(
    df: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a 1-based ``rank`` per group, in a pseudorandom order determined by the IDs and seed."""
    bucket_bits = bucket_count(df).bit_length()
    hashed_df = df.selectExpr(
        "*", f"xxhash64({int(seed)}L, {', '.join(id_columns)}) AS _draw"
    )
    bucketed_df = hashed_df.selectExpr(
        "*", f"shiftright(_draw, {64 - bucket_bits}) AS {BUCKET_COLUMN}"
    )
    return with_rank(bucketed_df, keys, ["_draw", *id_columns]).drop(
        "_draw", BUCKET_COLUMN, "group_size"
    )


def _validate_n_folds(n_folds: int) -> None:
    if n_folds < 2:
        raise ValueError(f"a cross-validation needs at least 2 folds, not {n_folds}")


def assign_shuffled_folds(
    df: DataFrame, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign ``fold`` round-robin over each label's shuffled rows; sizes differ by at most one."""
    _validate_n_folds(n_folds)
    ranked_df = with_shuffled_rank(df, ["label"], ["row_id"], seed)
    return ranked_df.selectExpr(
        "* EXCEPT (rank)", f"int((rank - 1) % {n_folds}) AS fold"
    )


def assign_ordered_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Assign ``fold`` by splitting each label's rows evenly into contiguous ``row_id`` ranges."""
    _validate_n_folds(n_folds)
    bucketed_df = df.transform(make_value_bucketizer(df, ["label"], "row_id"))
    return with_rank(bucketed_df, ["label"], ["row_id"]).selectExpr(
        f"* EXCEPT ({BUCKET_COLUMN}, rank, group_size)",
        f"int(({n_folds} * (rank - 1)) DIV group_size) AS fold",
    )


def class_weights(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the training set's class counts and weights for each group and held-out fold."""
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    train_size = "train_positives + train_negatives"
    return (
        df.filter("label IN (0, 1) AND fold IS NOT NULL")
        .groupBy(*keys, "fold")
        .agg(expr("count_if(label = 1) AS pos"), expr("count_if(label = 0) AS neg"))
        .selectExpr(
            *keys,
            "fold",
            f"sum(pos) {window} - pos AS train_positives",
            f"sum(neg) {window} - neg AS train_negatives",
        )
        .selectExpr(
            "*",
            f"train_negatives / (train_positives + {POSITIVE_WEIGHT_EPSILON}D) AS positive_weight",
            f"try_divide({train_size}, 2 * train_positives) AS balanced_positive",
            f"try_divide({train_size}, 2 * train_negatives) AS balanced_negative",
        )
    )
