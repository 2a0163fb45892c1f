"""Sessionize each vehicle's verdicts, across all cameras, into trips by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import MINUTE, seconds_between
from kerbline.operators.sessions import (
    Measure,
    Measures,
    sessions,
    with_session_measures,
)
from kerbline.plans.scratch import materialise
from kerbline.warehouse.history import (
    deduplicate_verdicts,
    filter_known_vehicles,
    pass_count,
    ticket_count,
    vehicle_count,
    with_district,
)

TRIP_GAP = 15 * MINUTE
ROUTE_SEPARATOR = ">"

_STOP = ("event_time", "verdict_id", "radar_id")


def build_vehicle_trips(history: DataFrame, gap: timedelta = TRIP_GAP) -> DataFrame:
    """Return one row per trip with its start and end times, route, and pass and ticket counts.

    Trip boundaries are computed first and the stops are then collected per trip, so the trips of
    a hot vehicle are distributed across tasks.
    """
    start_measure = {"trip_start": Measure(F.min, F.col("event_time"))}
    stops = F.sort_array(F.collect_list(F.struct(*_STOP)))
    return (
        with_session_measures(
            materialise(_prepare_verdicts(history)), ["vehicle_id"], gap, start_measure
        )
        .groupBy("vehicle_id", "trip_start")
        .agg(
            F.max("event_time").alias("trip_end"),
            F.array_join(stops["radar_id"], ROUTE_SEPARATOR).alias("route"),
            pass_count(),
            ticket_count(),
        )
    )


def origin_destination_matrix(
    history: DataFrame, sections: DataFrame, gap: timedelta = TRIP_GAP
) -> DataFrame:
    """Aggregate trips with at least two camera passes by origin and destination district."""
    endpoints = {
        "first": Measure(F.min, F.struct(*_STOP)),
        "last": Measure(F.max, F.struct(*_STOP)),
    }
    trips = (
        _sessionize_trips(history, gap, endpoints)
        .filter(F.col("passes") >= 2)
        .withColumns({endpoint: F.col(endpoint)["radar_id"] for endpoint in endpoints})
    )
    trips = with_district(trips, sections, "first", "origin")
    trips = with_district(trips, sections, "last", "destination")
    return trips.groupBy("origin", "destination").agg(
        F.count("*").alias("trips"),
        vehicle_count(),
        F.count_if(F.col("tickets") > 0).alias("ticketed_trips"),
        F.avg(seconds_between("first_time", "last_time")).alias("mean_seconds"),
    )


def _prepare_verdicts(history: DataFrame) -> DataFrame:
    return deduplicate_verdicts(
        filter_known_vehicles(history),
        "vehicle_id",
        "radar_id",
        "event_time",
        "is_ticketed",
    )


def _sessionize_trips(
    history: DataFrame, gap: timedelta, extra_measures: Measures
) -> DataFrame:
    count_measures = {
        "passes": Measure(F.sum, F.lit(1)),
        "tickets": Measure(F.sum, F.when(F.col("is_ticketed"), 1).otherwise(0)),
    }
    return sessions(
        _prepare_verdicts(history),
        ["vehicle_id"],
        gap,
        {**count_measures, **extra_measures},
    )
