"""Approximate ROC and precision-recall AUC from binned scores, without sorting the scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starsieve.operators import curves
from starsieve.workspace import broadcast_if_small, materialize

# Number of equal-frequency bins for each group's positives. Must be a power of two.
NUM_QUANTILE_BINS = 1024

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY; it is exact below this many rows.
SKETCH_ACCURACY = 20_000


def approx_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact class counts, ``roc_auc`` within 0.005 and ``pr_auc`` within 0.01 per group.

    The first pass approximates the quantiles of each group's positive-class scores. The second
    counts both classes exactly at each quantile and between adjacent quantiles, and each such bin
    becomes one curve point. Only the order within a bin is lost. A bin of unequal scores holds
    about ``1 / NUM_QUANTILE_BINS`` of the positives, which bounds both errors regardless of class
    imbalance.
    """
    score_sql = f"IF({curves.IS_SCORED}, score, NULL) AS score"
    scores = predictions.selectExpr(
        f"struct({', '.join(keys)}) AS _group", "label", score_sql
    )
    probabilities = ", ".join(
        f"{i / NUM_QUANTILE_BINS!r}D" for i in range(NUM_QUANTILE_BINS + 1)
    )
    quantiles_sql = f"array_distinct(percentile_approx(score, array({probabilities}), {SKETCH_ACCURACY}))"
    positives = scores.filter("label = 1").groupBy("_group")
    bin_edges = materialize(positives.agg(expr(quantiles_sql).alias("cuts")))
    binned_df = scores.join(broadcast_if_small(bin_edges), "_group", "left").withColumn(
        "below", lit(0)
    )
    # Unrolled binary search for the number of bin edges below each score.
    for step in (
        NUM_QUANTILE_BINS >> shift for shift in range(NUM_QUANTILE_BINS.bit_length())
    ):
        next_index_sql = (
            f"IF(get(cuts, below + {step - 1}) < score, below + {step}, below)"
        )
        binned_df = binned_df.withColumn("below", expr(next_index_sql))
    bin_sql = "2 * below + int(nvl(get(cuts, below), double('nan')) = score) AS cutoff"
    window = "OVER (PARTITION BY _group ORDER BY cutoff DESC ROWS UNBOUNDED PRECEDING)"
    points = (
        binned_df.groupBy("_group", expr(bin_sql))
        .agg(
            expr("count_if(label = 1 AND score IS NOT NULL) AS pos"),
            expr("count_if(label = 0 AND score IS NOT NULL) AS neg"),
        )
        .selectExpr(
            "*", "_group.*", f"sum(pos) {window} AS tp", f"sum(neg) {window} AS fp"
        )
    )
    return curves.auc_from_points(points, keys).drop("n_points")
