"""Scalar quantization of vectors to int8 codes, with a bound on the quantization error.

A code's ``slack`` is an upper bound on the distance between the normalized code and the normalized
original vector. By the triangle inequality, two codes are enough to decide whether their vectors
match, unless their distance is within the sum of their error bounds of the distance threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starsieve.llm.arrays import get_bytes_and_offsets, list_lengths, list_values

_MAX_CODE = 127
_QUANTIZATION_ERROR_STEP = 2.0**-12
_ROUNDING_MARGIN = 1e-6


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    rows = list_values(vectors).astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def to_code_matrix(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length codes into an integer-valued float matrix whose dot products are exact."""
    code_bytes, _ = get_bytes_and_offsets(
        codes if isinstance(codes, pa.Array) else codes.combine_chunks()
    )
    return code_bytes.view(np.int8).astype(np.float64).reshape(len(codes), -1)


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def quantize_rows(rows: np.ndarray) -> np.ndarray:
    """Quantize each row of a ``to_scaled_matrix`` result independently to the int8 range."""
    return np.rint(rows * (_MAX_CODE / np.abs(rows).max(axis=1, keepdims=True)))


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norms = (np.einsum("ij,ij->i", rows, rows) for rows in (left, right))
    return left @ right.T / np.sqrt(np.outer(*squared_norms))


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def iter_unit_vectors_by_dim(
    codes: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group codes by dimension and yield the row indices and unit vectors of each group."""
    dims = pc.binary_length(codes).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, normalize_rows(to_code_matrix(codes.take(indices)))


def _quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = list_lengths(batch["vector"])
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            codes = quantize_rows(rows := to_scaled_matrix(dim_batch["vector"]))
            error = (
                np.linalg.norm(normalize_rows(codes) - normalize_rows(rows), axis=1)
                + _ROUNDING_MARGIN
            )
            buffers = [None, pa.py_buffer(codes.astype(np.int8))]
            packed = pa.Array.from_buffers(
                pa.binary(dim), len(dim_batch), buffers
            ).cast(pa.binary())
            error_bounds = (
                np.ceil(error / _QUANTIZATION_ERROR_STEP) * _QUANTIZATION_ERROR_STEP
            ).astype(np.float32)
            yield pa.record_batch(
                {"vec_id": dim_batch["vec_id"], "code": packed, "slack": error_bounds}
            )


def quantize_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``code`` and ``slack`` per ``vector``, which must be finite and nonzero."""
    return df.mapInArrow(_quantize_batches, "vec_id long, code binary, slack float")
