"""Approximate distinct vehicle counts using fixed-size HyperLogLog (HLL) and Theta sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import utc_week_start
from kerbline.sinks.tables import Table, TableLayout
from kerbline.warehouse.history import filter_known_vehicles

VEHICLE_SKETCHES_TABLE = TableLayout(
    "radar_id string, week_start date, sketch binary", partition_by="week_start"
)

# Sketches of 2^12 entries have a standard error of 1.6%.
_SKETCH_LG_CONFIG_K = 12


def store_weekly_sketches(history_df: DataFrame, table_name: str) -> None:
    """Upsert weekly HLL sketches of vehicle ids into a ``VEHICLE_SKETCHES_TABLE`` (a few KB per row).

    Adding a vehicle to a sketch is idempotent, so loads may overlap or be rerun.
    """
    merge_keys = ["radar_id", "week_start"]

    def merge_sketches(existing_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
        # Hash the id because sketches ignore empty strings.
        sketch = F.hll_sketch_agg(F.xxhash64("vehicle_id"), _SKETCH_LG_CONFIG_K)
        combined_df = (
            verdicts_df.groupBy(*merge_keys)
            .agg(sketch.alias("sketch"))
            .unionByName(existing_df)
        )
        return combined_df.groupBy(*merge_keys).agg(
            F.hll_union_agg("sketch").alias("sketch")
        )

    updates_df = filter_known_vehicles(history_df).withColumn(
        "week_start", utc_week_start("event_time")
    )
    Table(history_df.sparkSession, table_name, VEHICLE_SKETCHES_TABLE).merge(
        updates_df, merge_sketches
    )


def estimate_distinct_vehicles(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct vehicles by radar and week, by radar, by week and overall; null keys mark totals."""
    vehicle_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "vehicles"
    )
    grouping_sets = [["radar_id", "week_start"], ["radar_id"], ["week_start"]]
    subtotals_df = sketches_df.groupingSets(
        grouping_sets, "radar_id", "week_start"
    ).agg(vehicle_estimate)
    return subtotals_df.unionByName(
        sketches_df.agg(vehicle_estimate), allowMissingColumns=True
    )


def shared_vehicles(history_df: DataFrame, num_blocks: int = 8) -> DataFrame:
    """Estimate the intersection and union sizes of the vehicles seen by each pair of cameras.

    Verdicts are first aggregated to one Theta sketch per camera, so the self-join cost depends only
    on the number of cameras. Cameras are hashed into blocks, and each block pair runs in one task.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("vehicle_id"), _SKETCH_LG_CONFIG_K)
    sketches_df = (
        filter_known_vehicles(history_df)
        .groupBy("radar_id")
        .agg(sketch.alias("sketch"))
    )
    block_id = F.pmod(F.hash("radar_id"), F.lit(num_blocks))
    all_block_ids = F.explode(F.lit(list(range(num_blocks))))
    num_partitions = history_df.sparkSession.sparkContext.defaultParallelism

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches_df.select(
            F.col("radar_id").alias(f"radar_{suffix}"),
            F.col("sketch").alias(f"sketch_{suffix}"),
            F.theta_sketch_estimate("sketch").alias(f"vehicles_{suffix}"),
            block_id.alias(f"block_{suffix}"),
            all_block_ids.alias(f"block_{other_suffix}"),
        ).repartition(num_partitions, "block_a", "block_b")

    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.col("vehicles_a") + F.col("vehicles_b") - F.col("shared_vehicles")
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["block_a", "block_b"])
        .filter(F.col("radar_a") < F.col("radar_b"))
        .withColumn(
            "shared_vehicles", F.least(intersection_size, "vehicles_a", "vehicles_b")
        )
        .select(
            "radar_a", "radar_b", "shared_vehicles", union_size.alias("either_vehicles")
        )
    )
