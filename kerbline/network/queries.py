"""Network analysis queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.network import links, racing, speed_levels, trips
from kerbline.sources.dataset import read_table
from kerbline.warehouse.history import load_history


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's verdicts into trips."""
    return trips.build_vehicle_trips(load_history(spark, data_dir))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts between districts, with durations and the number of ticketed trips."""
    sections = read_table(spark, data_dir, "road_sections")
    return trips.origin_destination_matrix(load_history(spark, data_dir), sections)


def link_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 95th percentile travel times between consecutive cameras."""
    return links.compute_travel_times(links.find_moves(load_history(spark, data_dir)))


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest route between each pair of cameras, based on observed travel times."""
    return links.find_fastest_routes(links.find_moves(load_history(spark, data_dir)))


def radar_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each section's PageRank centrality in the traffic flow graph."""
    return links.compute_pagerank(links.find_moves(load_history(spark, data_dir)))


def racing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of vehicles ticketed within seconds of each other at three or more cameras."""
    return racing.find_racing_pairs(load_history(spark, data_dir))


def radar_speed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each radar's effect on speed, controlling for its vehicle mix."""
    return speed_levels.radar_speed_effects(load_history(spark, data_dir))
