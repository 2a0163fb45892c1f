"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import join_null_safe
from kerbline.plans.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a node of its ``component``.

    Node IDs may be numbers or strings; nodes with only self-loops are excluded. Each iteration
    contracts every node into the neighbour with the minimum hash, which shrinks the graph by a
    constant factor regardless of topology. The neighbours of a high-degree node are only
    aggregated, never collected into a list.
    """
    contractions: list[DataFrame] = []
    edges = materialise(_normalize_edges(edges))
    while not contractions or not edges.isEmpty():
        contractions.append(
            materialise(_find_min_neighbors(edges, seed=len(contractions)))
        )
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, contractions[-1])
        edges = materialise(_normalize_edges(edges))
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = _relabel_nodes(contraction, "component", labels)
    return materialise(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    hashes = [F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hashes[0] <= hashes[1], F.col("a"))
        .otherwise(F.col("b"))
        .alias("candidate"),
        F.least(*hashes).alias("rank"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("candidate", "rank").alias("component")
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    joined = join_null_safe(df, labels.toDF(node_col, "_label"), [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")
