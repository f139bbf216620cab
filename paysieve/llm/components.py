"""Connected components via alternating small-star/large-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.frames import settle, allow_skew_join
from paysieve.workspace import Staging


def connected_components(edge_list: DataFrame, staging: Staging) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in the two-column ``edge_list``.

    The root is the minimum node in its component. The iteration count is roughly logarithmic in
    the longest path. Each step uses only min aggregations, which combine map-side, and joins
    against one row per node, so no task has to hold a node's full adjacency list.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = settle(edges.filter("node != root").distinct(), staging)
    while not _is_star_forest(edges):
        edges = settle(_large_star_step(_small_star_step(edges)).distinct(), staging)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return allow_skew_join(edges.groupBy("node").agg(F.min("root").alias("least")))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(source_node.alias("node"), F.col("least").alias("root"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (end, is_larger)"
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("n"), F.bool_or("is_larger").alias("leaf")
    )
    return degrees.filter("leaf AND n > 1").isEmpty()
