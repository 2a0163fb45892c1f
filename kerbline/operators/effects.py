"""Ridge regression on two crossed factors: groups, such as cameras, and high-cardinality members.

The model is value = mean + group effect + member effect. Its normal equations are sparse, linking
each group only to the members observed in it, so they are solved over (member, group) aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.linear import solve_flow
from kerbline.plans.scratch import materialise


def fit_group_effects(observations: DataFrame, penalty: float) -> DataFrame:
    """Fit rows of ``group``, ``member`` and ``value`` with an L2 penalty on all effects.

    Groups and members are strings. Returns one row per group with its row ``count``, its ``raw``
    mean, and ``adjusted``, the global mean plus the group's effect.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    pair_stats = materialise(
        observations.groupBy("member", "group").agg(
            F.count("*").alias("count"), F.sum("value").alias("sum")
        )
    )
    global_mean = (
        pair_stats.agg(F.try_divide(F.sum("sum"), F.sum("count"))).first()[0] or 0.0
    )
    group_node, member_node = (
        F.concat(F.lit(f"{factor[0]}:"), factor) for factor in ("group", "member")
    )
    edges = pair_stats.withColumns(
        {"node": group_node, "target": member_node}
    ).unionByName(
        pair_stats.withColumns(
            {
                "node": member_node,
                "target": group_node,
                "group": F.lit(None).cast("string"),
            }
        )
    )
    nodes = edges.groupBy("node", "group").agg(
        (F.sum("count") + penalty).alias("weight"),
        F.sum("count").alias("count"),
        F.sum("sum").alias("sum"),
    )
    nodes = materialise(
        nodes.withColumn("amount", F.col("sum") - global_mean * F.col("count"))
    )

    # Solve for each node's effect multiplied by its weight.
    weighted_edges = edges.join(nodes.select("node", "weight"), "node")
    solution = solve_flow(
        nodes, weighted_edges.withColumn("share", -F.col("count") / F.col("weight"))
    )
    return (
        nodes.filter(F.col("group").isNotNull())
        .join(solution, "node")
        .select(
            "group",
            "count",
            (F.col("sum") / F.col("count")).alias("raw"),
            (global_mean + F.col("total") / F.col("weight")).alias("adjusted"),
        )
    )
