"""Road section queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.radar.readings import load_readings
from kerbline.sections import geometry, hotspots, movement
from kerbline.sources.dataset import read_table


def interpolate_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate ten evenly spaced measuring points along each road section."""
    return geometry.build_measuring_points(read_table(spark, data_dir, "road_sections"))


def section_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and mean speed at each measuring point."""
    sections = read_table(spark, data_dir, "road_sections")
    return geometry.compute_point_profile(load_readings(spark, data_dir), sections)


def misplaced_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings outside their radar's section, with the nearest matching section, if any."""
    sections = read_table(spark, data_dir, "road_sections")
    return geometry.find_misplaced_readings(load_readings(spark, data_dir), sections)


def section_travel_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pass's reported speed with its travel speed (distance over time)."""
    return movement.compute_travel_speeds(load_readings(spark, data_dir))


def harsh_speed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect harsh braking and acceleration between consecutive readings."""
    return movement.find_harsh_speed_changes(load_readings(spark, data_dir))


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each radar's pass and ticket counts across inactivity gaps."""
    return movement.compute_gap_sensitivity(load_readings(spark, data_dir))


def peak_section_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent vehicles per section and day."""
    return movement.compute_peak_occupancy(load_readings(spark, data_dir))


def speeding_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas of the map with a high rate of speeding."""
    return hotspots.find_speeding_hotspots(load_readings(spark, data_dir))
