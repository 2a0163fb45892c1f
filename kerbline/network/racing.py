"""Detect pairs of vehicles that are ticketed together at multiple cameras."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import SECOND, to_micros, slot
from kerbline.operators.joins import join_null_safe
from kerbline.plans.scratch import materialise
from kerbline.warehouse.history import deduplicate_tickets, filter_known_vehicles


def find_racing_pairs(
    history: DataFrame, max_gap: timedelta = 5 * SECOND, min_radars: int = 3
) -> DataFrame:
    """Return vehicle pairs ticketed at most ``max_gap`` apart at ``min_radars`` or more cameras.

    Prefix filtering avoids a quadratic self-join at busy cameras. A pair that meets at three
    cameras must meet at one that is not among the two busiest of either vehicle. Candidates are
    therefore generated only from each vehicle's quieter cameras, and their other encounters are
    then looked up by vehicle. The result is exact.
    """
    visits = materialise(_aggregate_visits(history, max_gap, min_radars))
    quiet_visits = visits.filter("is_quiet")
    # The leader is the vehicle with fewer visits, so a hot vehicle is only on the lookup side.
    a_is_leader = F.struct("a.visits", "a.vehicle_id") < F.struct(
        "b.visits", "b.vehicle_id"
    )
    candidates = (
        _explode_adjacent_cells(_as_join_side(quiet_visits, "a"))
        .join(_as_join_side(quiet_visits, "b"), ["radar_id", "cell"])
        .filter(
            a_is_leader
            & F.exists(
                "a.times", lambda ts: _count_nearby_tickets(ts, "b", max_gap) > 0
            )
        )
        .select(
            F.col("a.vehicle_id").alias("leader"),
            F.col("b.vehicle_id").alias("partner"),
        )
        .distinct()
    )
    paired_visits = _explode_adjacent_cells(
        _as_join_side(visits, "a").join(
            candidates, F.col("a.vehicle_id") == F.col("leader")
        )
    ).join(
        _as_join_side(visits, "b").withColumn("partner", F.col("b.vehicle_id")),
        ["partner", "radar_id", "cell"],
    )
    return _summarize_encounters(paired_visits, max_gap).filter(
        F.col("radars") >= min_radars
    )


def _aggregate_visits(
    history: DataFrame, max_gap: timedelta, min_radars: int
) -> DataFrame:
    """Collect ticket times by vehicle, camera and time bucket.

    Vehicles ticketed at fewer than ``min_radars`` cameras are excluded.
    """
    tickets = deduplicate_tickets(
        filter_known_vehicles(history), "vehicle_id", "radar_id", "event_time"
    )
    time_bucket = slot("event_time", max_gap).alias("cell")
    visits = tickets.groupBy("vehicle_id", "radar_id", time_bucket).agg(
        F.collect_list(F.unix_micros("event_time")).alias("times")
    )
    vehicle_radar_counts = tickets.groupBy("vehicle_id", "radar_id").count()
    radar_counts = tickets.groupBy("radar_id").agg(F.count("*").alias("crowding"))
    vehicle_window = Window.partitionBy("vehicle_id")
    volume_rank = F.row_number().over(
        vehicle_window.orderBy(F.desc("crowding"), "radar_id")
    )
    ranked = join_null_safe(vehicle_radar_counts, radar_counts, ["radar_id"]).select(
        "vehicle_id",
        "radar_id",
        (volume_rank >= min_radars).alias("is_quiet"),
        F.count("*").over(vehicle_window).alias("radars"),
        F.sum("count").over(vehicle_window).alias("visits"),
    )
    eligible = ranked.filter(F.col("radars") >= min_radars).drop("radars")
    return visits.join(eligible, ["vehicle_id", "radar_id"])


def _as_join_side(visits: DataFrame, alias: str) -> DataFrame:
    return visits.select(
        "radar_id", "cell", F.struct("vehicle_id", "visits", "times").alias(alias)
    )


def _explode_adjacent_cells(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "cell", F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1))
    )


def _count_nearby_tickets(ts: Column, side: str, max_gap: timedelta) -> Column:
    """Count the tickets on one side of the join that are within ``max_gap`` of ``ts``."""
    return F.size(
        F.filter(
            f"{side}.times", lambda other_ts: F.abs(other_ts - ts) <= to_micros(max_gap)
        )
    )


def _summarize_encounters(paired_visits: DataFrame, max_gap: timedelta) -> DataFrame:
    def get_first_match_time(side: str, other_side: str) -> Column:
        matches = F.filter(
            f"{side}.times",
            lambda ts: _count_nearby_tickets(ts, other_side, max_gap) > 0,
        )
        return F.timestamp_micros(F.array_min(matches))

    encounter_count = F.aggregate(
        "a.times",
        F.lit(0).cast("bigint"),
        lambda acc, ts: acc + _count_nearby_tickets(ts, "b", max_gap),
    )
    return (
        paired_visits.select(
            F.least("leader", "partner").alias("vehicle_a"),
            F.greatest("leader", "partner").alias("vehicle_b"),
            "radar_id",
            encounter_count.alias("encounters"),
            F.least(
                get_first_match_time("a", "b"), get_first_match_time("b", "a")
            ).alias("first_seen"),
        )
        .filter(F.col("encounters") > 0)
        .groupBy("vehicle_a", "vehicle_b")
        .agg(
            F.sum("encounters").alias("encounters"),
            F.count_distinct("radar_id").alias("radars"),
            F.min("first_seen").alias("first_seen"),
        )
    )
