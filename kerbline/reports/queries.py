"""Entry points that run the analyst reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.radar.readings import load_readings
from kerbline.reports import enforcement, offenders, speeds, vehicle_counts
from kerbline.sinks.tables import scratch_table
from kerbline.sources.dataset import read_table
from kerbline.warehouse.history import load_history


def enforcement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass, ticket and fined vehicle counts by radar, by district and for the whole city."""
    sections_df = read_table(spark, data_dir, "road_sections")
    return enforcement.compute_enforcement_totals(
        load_history(spark, data_dir), sections_df
    )


def speeding_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speeding statistics by district, weekday and hour."""
    sections_df = read_table(spark, data_dir, "road_sections")
    return enforcement.aggregate_by_hour_of_week(
        load_history(spark, data_dir), sections_df
    )


def weekly_ticket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week ticket rate trend for each radar."""
    return enforcement.compute_weekly_trend(load_history(spark, data_dir))


def ticket_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verdict statistics per grid cell at three zoom levels."""
    return enforcement.build_heatmap(load_history(spark, data_dir))


def speed_limit_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tickets each radar would issue under four different speed limits."""
    return enforcement.evaluate_limit_scenarios(load_history(spark, data_dir))


def top_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest fined vehicles at each radar."""
    return offenders.find_top_speeders(load_history(spark, data_dir))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles with three or more tickets within seven days."""
    return offenders.find_repeat_offenders(load_history(spark, data_dir))


def ticket_deterrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driving statistics for the weeks before and after a vehicle's first ticket."""
    return offenders.measure_deterrence(load_history(spark, data_dir))


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, 85th and 95th percentile speed for each section."""
    return speeds.compute_speed_percentiles(load_readings(spark, data_dir))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 85th percentile speed by section and hour of day."""
    return speeds.estimate_hourly_speed_percentiles(load_readings(spark, data_dir))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles by radar and week, with rollup totals, from stored HLL sketches."""
    table = scratch_table(spark, "sketches", vehicle_counts.VEHICLE_SKETCHES_TABLE)
    vehicle_counts.store_weekly_sketches(load_history(spark, data_dir), table.name)
    return vehicle_counts.estimate_distinct_vehicles(table.read())


def approx_shared_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vehicle overlap between each pair of cameras."""
    return vehicle_counts.shared_vehicles(load_history(spark, data_dir))
