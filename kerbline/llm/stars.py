"""Connected components by alternating large-star and small-star.

The method follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both steps
need only each node's minimum neighbour, so adjacency lists are never built, and the edges of a
high-degree node are only colocated in joins, where adaptive query execution can handle the skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import join_null_safe
from kerbline.plans.scratch import materialise


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``'s minimum node.

    Duplicate edges are allowed. Self-loops and edges with a null endpoint are ignored.
    """
    edges = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialise(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))).distinct())
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 and n > 1").count() == 0


def _with_min_smaller_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``least``, the minimum smaller neighbour of each edge's ``endpoint``, or null if none."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint)).agg(
        F.min("low").alias("least")
    )
    return join_null_safe(edges, min_neighbours, [endpoint], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_smaller_neighbour(edges, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _with_min_smaller_neighbour(edges, "high").select(
        new_high.alias("high"), F.col("least").alias("low")
    )
