"""Join-based shortest paths and PageRank over directed edges ``(source, target, weight)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import join_null_safe
from kerbline.operators.linear import solve_flow
from kerbline.plans.scratch import materialise
from kerbline.plans.shaping import with_column_no_pushdown
from kerbline.plans.sizing import broadcast_if_small, get_shuffle_partitions

_HOPS_PER_CHECKPOINT = 8
_PAIRS_PER_TASK = 100_000
_BROADCAST_ROW_BYTES = 128


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` and a shortest ``path`` for each ``source`` and other ``target``.

    Weights must be positive integers. Unreachable pairs are omitted. Ties are broken by fewest
    hops, then by the sort order of the path's nodes.

    Costs are computed first, and only the shortest paths are then reconstructed. A task therefore
    holds one row per node pair, regardless of the number of candidate paths.
    """
    edges = materialise(edges.select("source", "target", "weight"))
    costs = _compute_min_costs(edges)
    max_hops = costs.agg(F.max("hops")).first()[0] or 0
    paths, hops = _find_first_hops(costs, edges), 1
    while hops < max_hops:
        paths = _double_paths(materialise(paths))
        hops = 2 * hops
    return paths


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score``, its stationary probability in a random walk.

    With probability ``damping`` the walk follows an edge chosen in proportion to its weight;
    otherwise, and at dangling nodes, it teleports to a random node. The scores are proportional to
    the solution of visits = 1 + damping * inflow, which is solved to the relative ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("the damping must be at least 0 and below 1")
    edges = materialise(edges.select("source", "target", "weight"))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    transitions = join_null_safe(edges, out_weights, ["source"]).withColumns(
        {"node": F.col("source"), "share": damping * F.col("weight") / F.col("leaving")}
    )
    visits = solve_flow(
        _get_nodes(edges).withColumn("amount", F.lit(1.0)), transitions, tolerance
    )
    total_visits = visits.select(F.sum("total")).scalar()
    return visits.select("node", (F.col("total") / total_visits).alias("score"))


def _get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()


def _compute_min_costs(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` per ``source`` and ``target``, and the fewest ``hops`` at it.

    Each iteration relaxes only the pairs that improved in the previous one, until convergence.
    Pairs are partitioned by source, which never changes, so a pair's candidate costs are compared
    in the task that produces them as long as the edges are small enough to broadcast.
    """
    nodes = _get_nodes(edges)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        get_shuffle_partitions(edges),
        max(parallelism, nodes.count() ** 2 // _PAIRS_PER_TASK),
    )
    # Zero-weight self-loops carry the current costs into the next iteration.
    out_edges = materialise(edges.union(nodes.select("node", "node", F.lit(0))))
    out_edges = broadcast_if_small(
        out_edges.toDF("via", "next", "weight"), _BROADCAST_ROW_BYTES
    )
    costs = nodes.select("node", "node", F.lit(0), F.lit(0), F.lit(True))
    costs = costs.toDF("source", "target", "cost", "hops", "improved")
    while not costs.filter("improved").isEmpty():
        for _ in range(_HOPS_PER_CHECKPOINT):
            costs = _relax_edges(
                _repartition_by_source(costs, num_partitions), out_edges
            )
        costs = materialise(costs)
    return costs.drop("improved")


def _repartition_by_source(costs: DataFrame, num_partitions: int) -> DataFrame:
    """Force a stage boundary. Spark eliminates a shuffle on the existing partition key, and would
    then run all iterations, each with its own buffers, in as few as one task."""
    return with_column_no_pushdown(costs, "source", F.col("source")).repartition(
        num_partitions, "source"
    )


def _relax_edges(costs: DataFrame, out_edges: DataFrame) -> DataFrame:
    is_hop = F.col("weight") > 0
    # Spark hash-aggregates numeric columns. A struct or array would force a sort of all candidates.
    min_cost = F.min(F.col("cost") + F.col("weight"))
    improved = ~min_cost.eqNullSafe(F.min(F.when(~is_hop, F.col("cost"))))
    previous_hops = F.min(F.when(~is_hop, F.col("hops")))
    hops = F.when(improved, F.max("hops") + 1).otherwise(previous_hops)
    return (
        costs.join(
            out_edges, (F.col("target") == F.col("via")) & (F.col("improved") | ~is_hop)
        )
        .groupBy("source", F.col("next").alias("target"))
        .agg(min_cost.alias("cost"), hops.alias("hops"), improved.alias("improved"))
    )


def _find_first_hops(costs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each pair's ``cost``, with the first edge of its shortest path as ``path``."""
    first_edges = broadcast_if_small(
        edges.toDF("source", "next", "weight"), _BROADCAST_ROW_BYTES
    )
    return (
        costs.withColumnRenamed("source", "next")
        .join(first_edges, "next")
        .withColumns(
            {"cost": F.col("cost") + F.col("weight"), "hops": F.col("hops") + 1}
        )
        .join(
            broadcast_if_small(costs, _BROADCAST_ROW_BYTES), costs.columns, "left_semi"
        )
        .groupBy("source", "target", "cost")
        .agg(F.array("source", F.min("next")).alias("path"))
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each incomplete path with the path from its last node towards its target."""
    suffixes = paths.select("source", "target", F.slice("path", 2, F.size("path")))
    extended_path = F.coalesce(F.concat("path", "rest"), "path")
    return (
        paths.withColumn("end", F.element_at("path", -1))
        .join(suffixes.toDF("end", "target", "rest"), ["end", "target"], "left")
        .select("source", "target", "cost", extended_path.alias("path"))
    )
