"""Cross-check plates against vehicle ids, timestamps and locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import HOUR, to_micros, micros_between
from kerbline.functions.geo import haversine_metres
from kerbline.operators.components import connected_components
from kerbline.operators.joins import join_null_safe
from kerbline.operators.sequences import with_previous_row
from kerbline.plates.reviews import read_plate
from kerbline.warehouse.history import deduplicate_tickets, filter_known_vehicles

MAX_FEASIBLE_KMH = 200.0


def get_verdicts_with_plates(history: DataFrame) -> DataFrame:
    """Return verdicts that have a plate, adding the normalised plate as ``read_plate``."""
    return history.select("*", read_plate()).filter(F.col("read_plate").isNotNull())


def count_plate_reads(tickets: DataFrame) -> DataFrame:
    """Count ``reads`` per vehicle and plate."""
    return tickets.groupBy("vehicle_id", "read_plate").agg(F.count("*").alias("reads"))


def get_most_common_plates(read_counts: DataFrame) -> DataFrame:
    """Return each vehicle's most common plate as ``usual_plate``.

    ``usual_reads`` is that plate's read count and ``all_reads`` is the vehicle's total.
    """
    count_and_plate = F.struct(
        F.col("reads").alias("usual_reads"), F.col("read_plate").alias("usual_plate")
    )
    return (
        read_counts.groupBy("vehicle_id")
        .agg(F.max(count_and_plate).alias("usual"), F.sum("reads").alias("all_reads"))
        .select("vehicle_id", "usual.*", "all_reads")
    )


def find_suspect_reads(history: DataFrame) -> DataFrame:
    """Find tickets whose plate differs from the one on more than half of the vehicle's tickets."""
    tickets = deduplicate_tickets(
        get_verdicts_with_plates(filter_known_vehicles(history)),
        "vehicle_id",
        "read_plate",
    )
    most_common_plates = get_most_common_plates(count_plate_reads(tickets))
    majority_plates = most_common_plates.filter(
        2 * F.col("usual_reads") > F.col("all_reads")
    )
    return (
        join_null_safe(tickets, majority_plates, ["vehicle_id"])
        .filter(F.col("read_plate") != F.col("usual_plate"))
        .select(*tickets.columns, "usual_plate", "usual_reads")
        .withColumn("edit_distance", F.levenshtein("read_plate", "usual_plate"))
    )


def find_cloned_plates(
    history: DataFrame, sections: DataFrame, max_feasible_kmh: float = MAX_FEASIBLE_KMH
) -> DataFrame:
    """Find consecutive tickets for a plate that imply a travel speed above ``max_feasible_kmh``."""
    tickets = deduplicate_tickets(
        get_verdicts_with_plates(history), "read_plate", "radar_id", "event_time"
    )
    tickets_with_coords = tickets.join(
        sections.select("radar_id", "end_lat", "end_lon"), "radar_id"
    )
    coord_cols = ("previous.end_lat", "previous.end_lon", "end_lat", "end_lon")
    return (
        with_previous_row(
            tickets_with_coords.drop("radar_id"),
            ["read_plate"],
            ["event_time", "verdict_id"],
        )
        .select(
            F.col("read_plate").alias("plate"),
            F.col("previous.verdict_id").alias("first_id"),
            F.col("verdict_id").alias("second_id"),
            haversine_metres(*map(F.col, coord_cols)).alias("metres"),
            micros_between("previous.event_time", "event_time").alias("gap_us"),
        )
        .filter(
            F.col("metres")
            > F.col("gap_us") / to_micros(HOUR) * max_feasible_kmh * 1000
        )
    )


def build_identity_groups(history: DataFrame) -> DataFrame:
    """Group vehicles into connected components linked by shared plates.

    Each vehicle is linked to the plate's minimum vehicle id (``holder``) instead of to every other
    vehicle with that plate, so the edge count stays linear even for widely shared plates.
    """
    vehicle_plates = (
        get_verdicts_with_plates(filter_known_vehicles(history))
        .select("vehicle_id", "read_plate")
        .distinct()
    )
    plate_holders = vehicle_plates.groupBy("read_plate").agg(
        F.min("vehicle_id").alias("holder")
    )
    edges = join_null_safe(vehicle_plates, plate_holders, ["read_plate"])
    components = connected_components(
        edges.select("vehicle_id", "holder").toDF("a", "b")
    )
    vehicles = (
        edges.groupBy("vehicle_id")
        .agg(F.count_if(F.col("vehicle_id") == F.col("holder")).alias("plates_held"))
        .join(components.withColumnRenamed("node", "vehicle_id"), "vehicle_id", "left")
        .withColumn("component", F.coalesce("component", "vehicle_id"))
    )
    groups = vehicles.groupBy("component").agg(
        F.min("vehicle_id").alias("group_id"),
        F.count("*").alias("group_vehicles"),
        F.sum("plates_held").alias("group_plates"),
    )
    return join_null_safe(vehicles, groups, ["component"]).drop(
        "plates_held", "component"
    )
