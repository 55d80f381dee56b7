"""Connected components for distributed edge DataFrames and small in-memory graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.joins import skew_aware_left_join
from cartcast.storage.workspace import Scratch


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to `n_nodes - 1`."""
    roots = np.arange(n_nodes)
    while len(unmerged_edges := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged_edges]]
        dst = roots[dst[unmerged_edges]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return `(node, root)` for each non-root node in the two-column `edges`. A component's root is its smallest node.

    Alternates large-star and small-star steps until every component is a star, in roughly log(component size) steps
    (Kiveris et al., "Connected components in MapReduce and beyond", 2014). Each step aggregates a minimum per node and
    joins it back instead of collecting adjacency lists, so nodes can have any degree.
    """
    ordered = (
        edges.toDF("a", "b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .filter("node != root")
    )
    current = scratch.write(ordered.distinct())
    while not _is_star_forest(current):
        previous = current
        current = scratch.write(_small_star(_large_star(current)))
        scratch.release(previous)
    return current


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    nodes = edges.selectExpr(
        "inline(array(struct(node, true AS has_root), struct(root AS node, false AS has_root)))"
    )
    return (
        nodes.groupBy("node")
        .agg(F.expr("bool_or(has_root) AND count(*) > 1 AS inner"))
        .filter("inner")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return skew_aware_left_join(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_edges = skew_aware_left_join(edges, min_neighbours, ["node"]).selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )
    return new_edges.distinct()
