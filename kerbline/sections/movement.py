"""Vehicle movement metrics for road sections, computed from radar readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    MICROSECOND,
    SECOND,
    to_micros,
    seconds_between,
    shift_timestamp,
    utc_date,
)
from kerbline.functions.geo import haversine_metres
from kerbline.operators.sequences import with_previous_row, count_open_intervals
from kerbline.operators.sessions import Measure, merge_spans, sessions
from kerbline.radar.passes import (
    PASS_KEY,
    RADAR_VEHICLE_KEY,
    Rules,
    find_passes,
    mean_speed,
    speed_measures,
)

KMH_PER_METRE_PER_SECOND = 3.6


def compute_travel_speeds(readings: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Compare each pass's mean reported speed with its travel speed (distance over time).

    A pass is flagged as ``disputed`` if exactly one of the two exceeds the speed limit.
    """
    first_reading = Measure(F.min, F.struct("event_time", "message_id", "lat", "lon"))
    distance_metres = haversine_metres(
        *map(F.col, ("first.lat", "first.lon", "lat", "lon"))
    )
    travel_speed = (
        distance_metres
        / seconds_between("pass_start", "event_time")
        * KMH_PER_METRE_PER_SECOND
    )
    is_disputed = (F.col("avg_speed") > rules.limit) != (
        F.col("travel_speed") > rules.limit
    )
    return (
        find_passes(readings, rules.gap, {"first": first_reading})
        .filter(F.col("event_time") > F.col("pass_start"))
        .select(*PASS_KEY, "avg_speed", travel_speed.alias("travel_speed"))
        .withColumn("disputed", is_disputed)
    )


def find_harsh_speed_changes(
    readings: DataFrame, threshold: float = 2.0, gap: timedelta = Rules.gap
) -> DataFrame:
    """Return readings whose absolute acceleration exceeds ``threshold`` m/s^2.

    Acceleration is measured from the previous reading and is negative for braking.
    """
    order_cols = ["event_time", "message_id"]
    lagged_df = with_previous_row(
        readings.select(*RADAR_VEHICLE_KEY, *order_cols, "speed"),
        RADAR_VEHICLE_KEY,
        order_cols,
        gap,
    )
    speed_delta = (F.col("speed") - F.col("previous.speed")) / KMH_PER_METRE_PER_SECOND
    acceleration = F.try_divide(
        speed_delta, seconds_between("previous.event_time", "event_time")
    )
    return lagged_df.select(
        "message_id",
        *RADAR_VEHICLE_KEY,
        "event_time",
        acceleration.alias("acceleration")
    ).filter(F.abs("acceleration") > threshold)


def compute_gap_sensitivity(
    readings: DataFrame,
    gap_seconds: Sequence[int] = (5, 15, 60, 300),
    limit: float = Rules.limit,
) -> DataFrame:
    """Count passes and tickets per radar for each inactivity gap.

    Readings are sessionized once with the shortest gap. Longer gaps only merge those sessions.
    """
    base_sessions = sessions(
        readings, RADAR_VEHICLE_KEY, min(gap_seconds) * SECOND, speed_measures()
    )
    passes = merge_spans(
        base_sessions.withColumn(
            "gap_seconds", F.explode(F.lit(sorted(set(gap_seconds))))
        ),
        [*RADAR_VEHICLE_KEY, "gap_seconds"],
        F.col("gap_seconds").cast("bigint") * to_micros(SECOND),
        dict.fromkeys(speed_measures(), F.sum),
    )
    return passes.groupBy("gap_seconds", "radar_id").agg(
        F.count("*").alias("passes"),
        F.count_if(mean_speed() > limit).alias("tickets"),
        F.count_if(F.col("readings") == 1).alias("single_reading_passes"),
    )


def compute_peak_occupancy(
    readings: DataFrame, gap: timedelta = Rules.gap
) -> DataFrame:
    """Return the peak concurrent vehicle count per radar and day, and when it first occurred.

    Occupancy is sampled each time a vehicle enters the section.
    """
    occupancy = count_open_intervals(
        sessions(readings, RADAR_VEHICLE_KEY, gap, {}),
        ["radar_id"],
        F.col("first_time"),
        shift_timestamp("last_time", MICROSECOND),
    )
    return occupancy.groupBy("radar_id", utc_date("at").alias("pass_date")).agg(
        F.max("open").alias("peak_vehicles"),
        F.min(F.struct(-F.col("open"), "at"))["at"].alias("peak_at"),
    )
