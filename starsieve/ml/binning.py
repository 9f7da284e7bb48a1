"""Compute each model's feature medians and bin edges from its training rows before tree fitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starsieve.operators import quantiles
from starsieve.operators.reshape import finite_cells
from starsieve.workspace import collect_bounded

NO_FOLD = -1
MAX_BINS = 255


@dataclass(frozen=True, order=True)
class Split:
    """A model's training split, holding out one ``fold`` and, for stacking, one ``inner_fold``.

    Each stacked model assigns its training rows to inner folds, stored in ``inner_fold_column``.
    """

    fold: int = NO_FOLD
    inner_fold: int = NO_FOLD

    @property
    def inner_fold_column(self) -> str:
        return f"inner_fold_{self.fold + 1}"

    @property
    def condition(self) -> str:
        inner_filter = f" AND {self.inner_fold_column} != {self.inner_fold}"
        return (
            f"fold != {self.fold}{inner_filter if self.inner_fold != NO_FOLD else ''}"
        )


@dataclass(frozen=True, eq=False)
class Binning:
    """A split's class counts, and the median and bin edges of each feature with a finite value.

    ``edges`` has a row per feature, padded with infinity; bin ``k`` ends at edge ``k`` inclusive.
    """

    negatives: int
    positives: int
    medians: Mapping[str, float]
    edges: np.ndarray

    @property
    def n_rows(self) -> int:
        return self.negatives + self.positives


def _edges(stats: Mapping, n_bins: int) -> np.ndarray:
    """Return quantile bin edges, plus two that isolate the median used to impute missing values."""
    low = stats["lower_middle"]
    median = stats["median"]
    high = stats["upper_middle"]
    median_cuts = (
        [low, median / 2 + high / 2]
        if low < high
        else [np.nextafter(median, -np.inf), median]
    )
    cuts = np.unique(
        [*np.nextafter(stats["below"], -np.inf), *stats["above"], *median_cuts]
    )
    cuts = cuts[(cuts >= stats["lowest"]) & (cuts < stats["highest"])]
    return np.pad(cuts, (0, n_bins - len(cuts)), constant_values=np.inf)


def fit_binnings(
    df: DataFrame, features: Sequence[str], splits: Sequence[Split], n_bins: int
) -> dict[Split, Binning]:
    """Compute exact medians and quantiles for every split with a single distributed sort."""
    if not 4 <= n_bins <= MAX_BINS:
        raise ValueError(f"the number of bins must be between 4 and {MAX_BINS}")
    columns = [*features, "label"]
    inner_fold_cols = {
        split.inner_fold_column for split in splits if split.inner_fold != NO_FOLD
    }
    melted_df = finite_cells(df, ["fold", *sorted(inner_fold_cols)], columns)
    below, above = quantiles.quantile_cut_conditions(n_bins - 2)
    stats_df = (
        quantiles.rank_distinct_values(
            melted_df, ["column_no"], [split.condition for split in splits]
        )
        .filter(f"{quantiles.IS_MEDIAN_OR_EXTREME} OR {below} OR {above}")
        .groupBy("subset", "column_no")
        .agg(
            F.max("total").alias("n_values"),
            expr("sum(IF(value = 1, n, 0)) AS n_ones"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            expr(quantiles.LOWER_MEDIAN).alias("lower_middle"),
            expr(quantiles.UPPER_MEDIAN).alias("upper_middle"),
            quantiles.median().alias("median"),
            expr(f"collect_list(value) FILTER (WHERE {below}) AS below"),
            expr(f"collect_list(value) FILTER (WHERE {above}) AS above"),
        )
    )
    stats_by_split: list[dict[str, dict]] = [{} for _ in splits]
    for row in collect_bounded(stats_df, len(splits) * len(columns)).to_pylist():
        stats_by_split[row["subset"]][columns[row["column_no"]]] = row

    def build_binning(stats: dict[str, dict]) -> Binning:
        label_stats = stats.get("label", {"n_values": 0, "n_ones": 0})
        valid_features = [name for name in features if name in stats]
        return Binning(
            negatives=label_stats["n_values"] - label_stats["n_ones"],
            positives=label_stats["n_ones"],
            medians={name: stats[name]["median"] for name in valid_features},
            edges=np.reshape(
                [_edges(stats[name], n_bins) for name in valid_features],
                (len(valid_features), n_bins),
            ),
        )

    return dict(zip(splits, map(build_binning, stats_by_split), strict=True))
