"""Reports on top speeders, repeat offenders and the deterrent effect of tickets."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import WEEK, floor_div, to_micros, micros_between
from kerbline.functions.numbers import is_finite
from kerbline.operators.grouping import top_n_per_key
from kerbline.operators.joins import join_null_safe
from kerbline.operators.sequences import compute_rolling_counts
from kerbline.warehouse.history import (
    deduplicate_tickets,
    deduplicate_verdicts,
    mean_finite_speed,
    filter_known_vehicles,
    pass_count,
    ticket_count,
    vehicle_count,
)


def find_top_speeders(history_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` fined vehicles per radar, ranked by their highest-speed ticket there."""
    ticket = F.struct("verdict_id", "avg_speed", "license_plate")
    fastest_df = (
        filter_known_vehicles(history_df)
        .filter(F.col("is_ticketed") & is_finite("avg_speed"))
        .groupBy("radar_id", "vehicle_id")
        .agg(
            F.min_by(ticket, F.struct(-F.col("avg_speed"), "verdict_id")).alias(
                "ticket"
            )
        )
        .select("radar_id", "vehicle_id", "ticket.*")
    )
    ranked_df = top_n_per_key(
        fastest_df, ["radar_id"], [F.desc("avg_speed"), "verdict_id"], top_n
    )
    return ranked_df.select(
        "radar_id", F.col("rank").alias("speed_rank"), *fastest_df.columns[1:]
    )


def find_repeat_offenders(
    history_df: DataFrame, threshold: int = 3, window_duration: timedelta = WEEK
) -> DataFrame:
    """Find vehicles with ``threshold`` or more tickets in a rolling window, and when they first reached it."""
    tickets_df = deduplicate_tickets(
        filter_known_vehicles(history_df), "vehicle_id", "radar_id", "event_time"
    )
    peaks_df = (
        compute_rolling_counts(
            tickets_df, ["vehicle_id"], "event_time", window_duration
        )
        .filter(F.col("recent") >= threshold)
        .groupBy("vehicle_id")
        .agg(F.max("recent").alias("peak_tickets"), F.min("at").alias("first_reached"))
    )
    totals_df = tickets_df.groupBy("vehicle_id").agg(
        F.count("*").alias("tickets"), F.count_distinct("radar_id").alias("radars")
    )
    return totals_df.join(peaks_df, "vehicle_id")


def measure_deterrence(history_df: DataFrame) -> DataFrame:
    """Aggregate fined vehicles' passes, tickets and mean speed by week relative to their first ticket."""
    known_vehicles_df = filter_known_vehicles(history_df)
    first_tickets_df = (
        known_vehicles_df.filter("is_ticketed")
        .groupBy("vehicle_id")
        .agg(F.min("event_time").alias("fined_at"))
    )
    verdicts_df = deduplicate_verdicts(
        known_vehicles_df, "vehicle_id", "event_time", "is_ticketed", "avg_speed"
    )
    week_offset = floor_div(micros_between("fined_at", "event_time"), to_micros(WEEK))
    return (
        join_null_safe(verdicts_df, first_tickets_df, ["vehicle_id"])
        .filter(F.col("event_time") != F.col("fined_at"))
        .groupBy(week_offset.cast("int").alias("week_offset"))
        .agg(pass_count(), vehicle_count(), ticket_count(), mean_finite_speed())
    )
