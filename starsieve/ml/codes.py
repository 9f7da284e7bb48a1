"""Encode training rows as a compact integer matrix shared by all models in a fit.

Each model has its own medians and bin edges. A value's *code* is its position in the sorted union
of all models' edges. Every model can look up its own bin from the code, so a row is stored only
once regardless of how many models train on it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from starsieve.ml.binning import Binning, Split

# The code reserved for missing values.
MISSING_CODE = 0

# Blocks are large so that even a deep node has many rows per block to aggregate into a histogram.
BLOCK_ROWS = 1 << 18

# Row-wise operations process a block in chunks of this many rows, to fit in the CPU cache.
CHUNK_ROWS = 1 << 15

_BLOCK_CELLS = 1 << 24

# Optional column holding an earlier model's margins, used to warm-start boosting.
PRIOR_COLUMN = "prior"


class Block(NamedTuple):
    """A batch of encoded training rows, indexed by the last axis of each array.

    ``codes`` has shape (features, rows), and ``members`` is a bitmask of the models that train on
    each row. ``prior`` has shape (1, rows) if the table has that column, otherwise (0, rows).
    """

    codes: np.ndarray
    label: np.ndarray
    key: np.ndarray
    members: np.ndarray
    prior: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.key)

    def take(self, rows: np.ndarray) -> Block:
        return Block(*(array.take(rows, axis=-1) for array in self))

    def stretches(self) -> Iterator[tuple[slice, Block]]:
        """Yield ``(row_slice, chunk)`` pairs, each chunk a zero-copy view of this block."""
        for start in range(0, self.n_rows, CHUNK_ROWS):
            row_slice = slice(start, start + CHUNK_ROWS)
            yield row_slice, Block(*(array[..., row_slice] for array in self))

    def is_member(self, model_no: int) -> np.ndarray:
        return self.members[model_no >> 3] & (0x80 >> (model_no & 7)) != 0

    def rows_of(self, model_no: int) -> np.ndarray:
        """Return the indices of a model's training rows."""
        return np.flatnonzero(self.is_member(model_no))


class BinLookup(NamedTuple):
    """One model's bins: per column, the last code of each bin and the bin for missing values."""

    model_no: int
    last_codes: np.ndarray
    gap_bins: np.ndarray

    @property
    def n_bins(self) -> np.ndarray:
        """The number of bins used by each column."""
        return (self.last_codes < self.last_codes[:, -1:]).sum(axis=1) + 1

    def table(self) -> np.ndarray:
        """Build a lookup table from column and code to bin."""
        n_columns, n_bins = self.last_codes.shape
        widths = np.diff(self.last_codes.astype(np.intp), prepend=-1)
        bins = np.tile(np.arange(n_bins, dtype=np.uint8), n_columns).repeat(
            widths.ravel()
        )
        table = bins.reshape(n_columns, -1)
        table[:, MISSING_CODE] = self.gap_bins
        return table

    def bins(self, block: Block) -> np.ndarray:
        bins = np.empty(block.codes.shape, np.uint8)
        for table, codes, column_bins in zip(
            self.table(), block.codes, bins, strict=True
        ):
            table.take(codes, out=column_bins, mode="clip")
        return bins


@dataclass(frozen=True, eq=False)
class ModelView:
    """One model's view of the shared code matrix.

    ``edges`` has an entry for every column, and ``columns`` lists those that the model uses.
    """

    binning: Binning
    columns: np.ndarray
    edges: np.ndarray
    lookup: BinLookup

    @property
    def splittable(self) -> np.ndarray:
        """The columns that are not constant across the model's training rows."""
        return np.flatnonzero(np.isfinite(self.edges[:, 0])).astype(np.int16)


class FeatureEncoding:
    """The shared integer encoding of a table's features, and each model's view of it."""

    def __init__(
        self, features: Sequence[str], binnings: Mapping[Split, Binning]
    ) -> None:
        if not features:
            raise ValueError("there must be a feature to learn from")
        self._features = list(features)
        columns = [
            np.array([self._features.index(name) for name in binning.medians], np.intp)
            for binning in binnings.values()
        ]
        n_bins = max(binning.edges.shape[1] for binning in binnings.values())
        edges = np.full((len(binnings), len(features), n_bins), np.inf)
        medians = np.zeros(edges.shape[:2])
        for model_no, binning in enumerate(binnings.values()):
            edges[model_no, columns[model_no]] = binning.edges
            medians[model_no, columns[model_no]] = list(binning.medians.values())

        self._edges = [
            np.unique(cuts[np.isfinite(cuts)]) for cuts in edges.swapaxes(0, 1)
        ]
        max_code = max(map(len, self._edges)) + 1
        # Reserve the dtype's maximum value as a sentinel greater than every code.
        self._type = np.min_scalar_type(max_code + 1)
        positions = [
            cuts.searchsorted(edges[:, col]) for col, cuts in enumerate(self._edges)
        ]
        last_codes = np.where(
            np.isinf(edges), max_code, np.stack(positions, axis=1) + 1
        )
        missing_bins = (edges < medians[..., None]).sum(axis=-1, dtype=np.uint8)
        self.views = {
            split: ModelView(
                binning,
                columns[model_no],
                edges[model_no],
                BinLookup(
                    model_no,
                    last_codes[model_no].astype(self._type),
                    missing_bins[model_no],
                ),
            )
            for model_no, (split, binning) in enumerate(binnings.items())
        }

    def encode(self, df: DataFrame) -> RDD[Block]:
        """Encode ``df`` into blocks. Requires ``key``, ``label``, feature and fold columns."""
        edges = dict(zip(self._features, self._edges, strict=True))
        code_dtype = self._type
        chunk_rows = min(CHUNK_ROWS, BLOCK_ROWS)
        # Use fewer rows per block for wide tables to bound memory usage.
        chunks_per_block = max(
            min(BLOCK_ROWS, _BLOCK_CELLS // len(edges)) // chunk_rows, 1
        )
        train_filters = {
            f"trains_{model_no}": split.condition
            for model_no, split in enumerate(self.views)
        }
        prior_cols = [PRIOR_COLUMN] if PRIOR_COLUMN in df.columns else []

        def to_block(table: pa.Table) -> Block:
            columns = {name: table[name].to_numpy() for name in table.schema.names}
            codes = [
                np.where(
                    np.isnan(columns[name]),
                    MISSING_CODE,
                    cuts.searchsorted(columns[name]) + 1,
                )
                for name, cuts in edges.items()
            ]
            return Block(
                codes=np.array(codes, code_dtype),
                label=columns["label"] == 1,
                key=columns["key"].view(np.uint64),
                members=np.packbits([columns[name] for name in train_filters], axis=0),
                prior=np.reshape(
                    [columns[name] for name in prior_cols],
                    (len(prior_cols), len(table)),
                ),
            )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoded_chunks = map(to_block, _rebatch(batches, chunk_rows))
            while chunks := list(islice(encoded_chunks, chunks_per_block)):
                block = Block(
                    *(
                        np.concatenate(parts, axis=-1)
                        for parts in zip(*chunks, strict=True)
                    )
                )
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        flag_exprs = (
            f"{condition} AS {name}" for name, condition in train_filters.items()
        )
        projected_df = df.selectExpr("key", "label", *prior_cols, *flag_exprs, *edges)
        return projected_df.mapInArrow(encode_partition, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )


def _rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``n_rows`` rows; the last one may be smaller."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= n_rows:
            yield table[:n_rows]
            table = table[n_rows:]
        buffered = [remainder for remainder in table.to_batches() if len(remainder)]
    if buffered:
        yield pa.Table.from_batches(buffered)
