"""The directed graph of cameras, built from vehicle moves between consecutive cameras."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import micros_between
from kerbline.network.trips import ROUTE_SEPARATOR, TRIP_GAP
from kerbline.operators.graphs import find_shortest_paths, page_rank
from kerbline.operators.quantiles import exact_percentiles
from kerbline.operators.sequences import with_previous_row
from kerbline.warehouse.history import deduplicate_verdicts, filter_known_vehicles

_LINK_KEYS = ("from_radar", "to_radar")


def find_moves(history: DataFrame, max_gap: timedelta = TRIP_GAP) -> DataFrame:
    """Pair each vehicle's consecutive verdicts at different cameras, with the time between them."""
    verdicts = deduplicate_verdicts(
        filter_known_vehicles(history), "vehicle_id", "radar_id", "event_time"
    )
    return (
        with_previous_row(
            verdicts, ["vehicle_id"], ["event_time", "verdict_id"], max_gap
        )
        .select(
            F.col("previous.radar_id").alias("from_radar"),
            F.col("radar_id").alias("to_radar"),
            micros_between("previous.event_time", "event_time").alias("duration_us"),
        )
        .filter((F.col("from_radar") != F.col("to_radar")) & (F.col("duration_us") > 0))
    )


def compute_travel_times(moves: DataFrame) -> DataFrame:
    """Compute the exact median and 95th percentile duration of each directed link."""
    percentiles = exact_percentiles(
        moves, _LINK_KEYS, "duration_us", {"median_us": 50, "p95_us": 95}
    )
    return percentiles.withColumnRenamed("count", "moves")


def find_fastest_routes(moves: DataFrame) -> DataFrame:
    """Find the shortest path between each pair of cameras, weighting links by median duration."""
    medians = exact_percentiles(moves, _LINK_KEYS, "duration_us", {"median_us": 50})
    edges = medians.select(*_LINK_KEYS, "median_us").toDF("source", "target", "weight")
    route = F.array_join("path", ROUTE_SEPARATOR)
    shortest_paths = find_shortest_paths(edges).select(
        "source", "target", "cost", route
    )
    return shortest_paths.toDF(*_LINK_KEYS, "travel_us", "route")


def compute_pagerank(moves: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each camera's PageRank, weighting links by their number of moves."""
    edges = moves.groupBy(*_LINK_KEYS).count().toDF("source", "target", "weight")
    return page_rank(edges, damping).withColumnRenamed("node", "radar_id")
