"""Connected components of a large graph, using alternating large-star and small-star steps."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.frames import join_salted, aggregate_salted, with_salt, materialize


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one from each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    non_root = nodes != nodes[root]
    return nodes[non_root], nodes[root[non_root]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), map each ``node`` to its component's minimum, ``root``.

    Roots have no row of their own. The edge count never grows, the number of iterations is
    logarithmic in component size, and edges of high-degree nodes are salted to avoid skew.
    """
    edges = materialize(_canonicalize_edges(edges), "links")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges.withColumnRenamed("other", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that ``node`` > ``other``, and deduplicate."""
    pairs = edges.toDF("a", "b").filter("a <> b")
    return pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS other").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    salted = with_salt(edges, "other")
    min_neighbour = F.least("node", F.min("other")).alias("least")
    return join_salted(
        salted, aggregate_salted(salted, ["node"], min_neighbour), ["node"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return _canonicalize_edges(_with_min_neighbour(edges).select(source, "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node").agg(F.count("*"), F.min("other"))
    return (
        nodes.toDF("node", "links", "least")
        .filter("least < node AND links > 1")
        .count()
        == 0
    )
