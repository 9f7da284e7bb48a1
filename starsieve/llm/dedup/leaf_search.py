"""Similarity search within a *tile*: one or two slices of a ``ProjectionForest`` fork.

Each edge is counted only in the first leaf that its two vectors share. Tiles are first searched on
quantized codes. The few vectors in pairs that the codes cannot resolve are then searched again at
full precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa

from starsieve.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from starsieve.llm.dedup.components import union_find
from starsieve.llm.dedup.projection_forest import ProjectionForest
from starsieve.llm.dedup.vector_codes import (
    to_code_matrix,
    pairwise_cosine_similarity,
    cosine_to_distance,
    quantize_rows,
    to_scaled_matrix,
    normalize_rows,
)

NO_CLIQUE = -1

_LEAF_BATCH_SIZE = 1024
_VECTORS_PER_BLOCK = 1024
_SINGLE_PRECISION_MARGIN = 1e-3


def _share_earlier_leaf(
    leaves_by_row: dict[int, np.ndarray], leaf: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the (``left``, ``right``) pairs that also share a leaf with a smaller id."""
    indices = left if left is right else np.concatenate([left, right])
    leaf_lists = [leaves_by_row[idx] for idx in indices.tolist()]
    rows = lengths_to_parent_indices(list(map(len, leaf_lists)))
    leaf_ids = np.concatenate(leaf_lists)
    earlier_leaves, columns = np.unique(leaf_ids[leaf_ids < leaf], return_inverse=True)
    rows = rows[leaf_ids < leaf]
    shares_leaf = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(earlier_leaves), _LEAF_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _LEAF_BATCH_SIZE)
        membership = np.zeros(
            (len(indices), min(_LEAF_BATCH_SIZE, len(earlier_leaves) - start)),
            np.float32,
        )
        membership[rows[in_batch], columns[in_batch] - start] = 1
        shares_leaf |= membership[: len(left)] @ membership[-len(right) :].T > 0
    return shares_leaf


def _get_leaves(
    indices: np.ndarray, codes: np.ndarray, forest: ProjectionForest
) -> dict[int, np.ndarray]:
    """Map row indices to leaf ids. Rerouting a few rows is cheaper than shuffling leaf lists."""
    rows, leaf_ids = forest.route(normalize_rows(codes[indices]))
    leaf_lists = np.split(
        leaf_ids[np.argsort(rows, kind="stable")],
        lengths_to_offsets(np.bincount(rows))[1:-1],
    )
    return dict(zip(indices.tolist(), leaf_lists, strict=True))


def _blocks(members: np.ndarray, cliques: np.ndarray) -> list[np.ndarray]:
    """Split the members of a leaf into blocks, placing the largest clique in separate blocks."""
    clique_ids = cliques[members]
    in_largest = (
        clique_ids
        == np.bincount(clique_ids[clique_ids != NO_CLIQUE], minlength=1).argmax()
    )
    return [
        group[start : start + _VECTORS_PER_BLOCK]
        for group in (members[in_largest], members[~in_largest])
        for start in range(0, len(group), _VECTORS_PER_BLOCK)
    ]


def _iter_block_pairs(
    tile: pa.Table, codes: np.ndarray, forest: ProjectionForest
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the block pairs of each leaf under the tile's fork, skipping single-clique pairs."""
    fork, low, high = (tile[name][0].as_py() for name in ("fork", "low", "high"))
    cliques = tile["clique"].to_numpy()
    slices = tile["slice"].to_numpy()
    indices, leaf_ids = forest.leaves_below(fork, normalize_rows(codes))
    order = np.argsort(leaf_ids)
    leaves, starts = np.unique(leaf_ids[order], return_index=True)
    for leaf, members in zip(leaves, np.split(indices[order], starts[1:]), strict=True):
        low_blocks = _blocks(members[slices[members] == low], cliques)
        if low == high:
            pairs = combinations_with_replacement(low_blocks, 2)
        else:
            pairs = product(
                low_blocks, _blocks(members[slices[members] == high], cliques)
            )
        for left, right in pairs:
            pair_cliques = cliques[np.concatenate([left, right])]
            if not pair_cliques.min() == pair_cliques.max() != NO_CLIQUE:
                yield leaf, left, right


def _iter_pruned_block_pairs(
    tile: pa.Table, codes: np.ndarray, forest: ProjectionForest, max_distance: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Filter ``_iter_block_pairs`` to codes that may have a neighbor within ``max_distance``."""
    unit_vectors = normalize_rows(codes).astype(np.float32)
    min_cosine = np.float32(1 - max_distance**2 / 2 - _SINGLE_PRECISION_MARGIN)
    for leaf, left, right in _iter_block_pairs(tile, codes, forest):
        is_close = unit_vectors[left] @ unit_vectors[right].T > min_cosine
        if left is right:
            np.fill_diagonal(is_close, False)
        if len(candidates := left[is_close.any(axis=1)]):
            yield leaf, candidates, (
                candidates if left is right else right[is_close.any(axis=0)]
            )


def _iter_candidate_pairs(
    tile: pa.Table, codes: np.ndarray, forest: ProjectionForest, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield pairs of index blocks with masks of their new definite and ambiguous matches."""
    cliques = tile["clique"].to_numpy()
    error_bounds = tile["slack"].to_numpy().astype(np.float64)
    max_distance = cosine_to_distance(threshold)
    block_pairs = list(
        _iter_pruned_block_pairs(
            tile, codes, forest, max_distance + 2 * error_bounds.max()
        )
    )
    is_candidate = np.zeros(len(codes), bool)
    for _, left, right in block_pairs:
        is_candidate[left] = is_candidate[right] = True
    leaves_by_row = (
        _get_leaves(np.flatnonzero(is_candidate), codes, forest) if block_pairs else {}
    )
    for leaf, left, right in block_pairs:
        is_new = ~_share_earlier_leaf(leaves_by_row, leaf, left, right)
        is_new &= (cliques[left, None] != cliques[right]) | (
            cliques[right] == NO_CLIQUE
        )
        if left is right:
            is_new &= left[:, None] < right
        if is_new.any():
            excess = (
                np.sqrt(
                    np.maximum(
                        2 - 2 * pairwise_cosine_similarity(codes[left], codes[right]), 0
                    )
                )
                - max_distance
            )
            margin = error_bounds[left, None] + error_bounds[right]
            yield left, right, is_new & (excess < -margin), is_new & (
                np.abs(excess) <= margin
            )


def _with_local_components(
    tile: pa.Table, block_matches: Iterable[tuple[np.ndarray, ...]]
) -> pa.Table:
    """Add each vector's local ``root`` and ``n_links``, given block pairs and their match masks."""
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right, is_match in block_matches:
        if not is_match.any():
            continue
        degrees[left] += is_match.sum(axis=1)
        degrees[right] += is_match.sum(axis=0)
        left_idx, right_idx = np.nonzero(is_match)
        roots = union_find(roots, left[left_idx], right[right_idx])
    with_roots = tile.append_column("root", tile["vec_id"].take(roots))
    return with_roots.append_column("n_links", pa.array(degrees))


def search_quantized(
    tile: pa.Table, forest: ProjectionForest, threshold: float
) -> pa.Table:
    """Return vectors that have definite matches first seen in this tile, or are ``undecided``."""
    # Sort so that each root is the smallest id in its component and edges converge on few roots.
    tile, undecided = tile.sort_by("vec_id"), np.zeros(len(tile), bool)
    candidates = _iter_candidate_pairs(
        tile, to_code_matrix(tile["code"]), forest, threshold
    )

    def iter_definite_matches() -> Iterator[tuple[np.ndarray, ...]]:
        for left, right, definite, ambiguous in candidates:
            undecided[left[ambiguous.any(axis=1)]] = undecided[
                right[ambiguous.any(axis=0)]
            ] = True
            yield left, right, definite

    result = _with_local_components(tile.drop_columns("code"), iter_definite_matches())
    result = result.append_column("undecided", pa.array(undecided))
    return result.filter(undecided | (result["n_links"].to_numpy() > 0))


def search_exact(
    tile: pa.Table, forest: ProjectionForest, threshold: float
) -> pa.Table:
    """Resolve at full precision the pairs that ``search_quantized`` left undecided in this tile."""
    tile = tile.sort_by("vec_id")
    vectors = to_scaled_matrix(tile["vector"])
    block_matches = (
        (
            left,
            right,
            ambiguous
            & (pairwise_cosine_similarity(vectors[left], vectors[right]) >= threshold),
        )
        for left, right, _, ambiguous in _iter_candidate_pairs(
            tile, quantize_rows(vectors), forest, threshold
        )
    )
    result = _with_local_components(tile.select(["vec_id"]), block_matches)
    return result.filter(result["n_links"].to_numpy() > 0)
