"""Pairwise-complete moments for all column pairs, computed with masked matrix products."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# To avoid catastrophic cancellation, a pair is recomputed with anchors from its own rows if
# centring leaves less than this fraction of either sum of squares.
_CANCELLATION_THRESHOLD = 1e-4


class Moments(NamedTuple):
    """Row count, means, and centred sums of products for each column pair ``x`` and ``y``.

    Each mean is stored as an ``anchor`` taken from the data plus a ``shift``. This preserves
    precision at large offsets and gives a constant column a sum of squares of exactly 0.
    """

    n: np.ndarray
    x_anchor: np.ndarray
    y_anchor: np.ndarray
    x_shift: np.ndarray
    y_shift: np.ndarray
    xx: np.ndarray
    yy: np.ndarray
    xy: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray) -> Moments:
        """Compute moments from a (columns, rows) matrix, treating non-finite values as missing."""
        present = np.isfinite(columns)
        anchors = np.array(
            [
                _upper_median(values[mask])
                for values, mask in zip(columns, present, strict=True)
            ]
        )
        centred = np.where(present, columns - anchors[:, None], 0.0)
        mask = present.astype(float)
        x, y = np.triu_indices(len(columns), 1)
        n = (mask @ mask.T)[x, y]
        products = (centred @ centred.T)[x, y]
        sums, squares = (
            (terms @ mask.T)[[x, y], [y, x]] for terms in (centred, centred * centred)
        )
        shifts = sums / np.maximum(n, 1)
        centred_squares = squares - sums * shifts
        fields = np.vstack(
            [
                n,
                anchors[[x, y]],
                shifts,
                centred_squares,
                products - sums[0] * shifts[1],
            ]
        )
        for pair in np.flatnonzero(
            (n > 0)
            & ~(centred_squares >= _CANCELLATION_THRESHOLD * squares).all(axis=0)
        ):
            indices = [x[pair], y[pair]]
            fields[:, pair] = _compute_pair_moments(
                columns[indices][:, present[indices].all(axis=0)]
            )
        return cls(*np.where(n > 0, fields, 0.0))

    def merged(self, other: Moments) -> Moments:
        """Return the combined moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        is_larger = self.n >= other.n
        large, small = (
            Moments(*np.where(is_larger, *operands))
            for operands in ((self, other), (other, self))
        )
        weight = small.n / np.maximum(large.n + small.n, 1)
        dx = (small.x_anchor - large.x_anchor + (small.x_shift - large.x_shift)) * (
            small.n > 0
        )
        dy = (small.y_anchor - large.y_anchor + (small.y_shift - large.y_shift)) * (
            small.n > 0
        )
        return large._replace(
            n=large.n + small.n,
            x_shift=large.x_shift + weight * dx,
            y_shift=large.y_shift + weight * dy,
            xx=large.xx + small.xx + large.n * weight * dx * dx,
            yy=large.yy + small.yy + large.n * weight * dy * dy,
            xy=large.xy + small.xy + large.n * weight * dx * dy,
        )


MOMENTS_SCHEMA = ", ".join(
    ["pair bigint", *(f"{name} double" for name in Moments._fields)]
)


def _upper_median(values: np.ndarray) -> float:
    return (
        np.partition(values, len(values) // 2)[len(values) // 2] if len(values) else 0.0
    )


def _compute_pair_moments(pair: np.ndarray) -> list[float]:
    centred = pair - pair[:, :1]
    shifts = centred.mean(axis=1)
    x, y = centred - shifts[:, None]
    return [len(x), *pair[:, 0], *shifts, x @ x, y @ y, x @ y]


def pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one partition's moments for each non-empty ``pair``, indexed in column order."""
    matrices = (
        np.array([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        for batch in batches
    )
    batch_moments = map(Moments.of, matrices)
    with np.errstate(over="ignore", invalid="ignore"):
        first = next(batch_moments, None)
        total = first and reduce(Moments.merged, batch_moments, first)
    if total:
        pairs = np.flatnonzero(total.n)
        yield pa.record_batch(
            [pairs, *np.array(total)[:, pairs]], ["pair", *Moments._fields]
        )
