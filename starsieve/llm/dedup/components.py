"""Connected components over a distributed edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starsieve.llm.frames import group_by_hash_bucket, salted_left_join
from starsieve.workspace import materialize, release, ship_package

EDGE_SCHEMA = "node bigint, root bigint"
_EDGES_PER_BUCKET = 500_000


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge index pairs with vectorized union-find, mapping each to its component's minimum."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Build one edge from each non-root node to its root, preserving the graph's connectivity."""
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots][is_non_root]})


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    return build_star_edges(
        nodes, union_find(np.arange(len(nodes)), *np.split(node_indices, 2))
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edges."""
    return (
        links.selectExpr("stack(2, node, true, root, false) AS (member, points)")
        .groupBy("member")
        .agg(expr("bool_or(points) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a (``node``, ``root``) edge list to its smallest reachable ``root``.

    Root nodes are omitted from the result, and edges with a null endpoint are ignored. Iterations
    alternate between pointer jumping and a union-find within hash buckets of nodes, as in the
    large-star/small-star algorithm, so long chains converge in few iterations. Each iteration is
    materialized, and the join is salted to handle skew from the roots of large components.
    """
    ship_package(links.sparkSession)
    edges_df = materialize(
        links.filter("node != root")
        .selectExpr("greatest(node, root) AS node", "least(node, root) AS root")
        .distinct()
    )
    while not _is_star_forest(edges_df):
        parents_df = edges_df.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        shortcut_edges_df = salted_left_join(
            edges_df, parents_df, ["root"], spread_by="node"
        ).selectExpr("node", "coalesce(above, root) AS root")
        buckets = group_by_hash_bucket(
            shortcut_edges_df, "node", edges_df.count() / _EDGES_PER_BUCKET
        )
        previous_df = edges_df
        edges_df = materialize(buckets.applyInArrow(_contract_edges, EDGE_SCHEMA))
        release(previous_df)
    return edges_df
