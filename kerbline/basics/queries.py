"""Queries that apply each general-purpose operator to a table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.basics import scaling
from kerbline.basics.spelling import NfcNormalizer
from kerbline.operators import grouping, routing, rows, sessions, user_code
from kerbline.radar.passes import RADAR_VEHICLE_KEY, Rules
from kerbline.radar.readings import load_readings
from kerbline.sources.dataset import SCHEMAS, read_table
from kerbline.sources.literals import create_literal_df

COUNTRIES = ("Avrenia", "Belmorra", "Cazuvia")
FEEDS = ("atlas", "census")
MERGED_TOPICS = ("temperature_messages", "name_messages", "verdict_messages")


def scale_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each event's value by 2 in a column expression, then by 4 in a Python function."""
    return scaling.apply_scale_factors(read_table(spark, data_dir, "events"))


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double each event's value using a column function with a bound argument."""
    events = read_table(spark, data_dir, "events").select("event_id", "value")
    return rows.map_columns(events, ["value"], scaling.multiply_column, factor=2)


def apply_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each event's value by 4 with a row-at-a-time function, dropping null values."""
    events = read_table(spark, data_dir, "events").select("event_id", "value")
    return user_code.apply_row_function(
        events, scaling.multiply_present, scaling.SCALED_SCHEMA, factor=4
    )


def apply_with_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise city names to Unicode NFC with a processor that sets up and tears down a cache."""
    cities = read_table(spark, data_dir, "city_records")
    return user_code.apply_with_lifecycle(
        cities, NfcNormalizer("city"), SCHEMAS["city_records"]
    )


def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's speed, keyed by vehicle ID."""
    return rows.key_by(
        load_readings(spark, data_dir), F.col("vehicle_id"), F.col("speed")
    )


def combine_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and count of event values per user."""
    return grouping.combine_per_key(
        read_table(spark, data_dir, "events"), ["user_id"], "value"
    )


def combine_globally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of all event values."""
    return grouping.combine_globally(read_table(spark, data_dir, "events"), "value")


def avg_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's average speed over all its readings."""
    return grouping.avg_per_key(load_readings(spark, data_dir), ["vehicle_id"], "speed")


def last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and position of each vehicle's latest reading."""
    readings = load_readings(spark, data_dir)
    positions = readings.select("vehicle_id", "event_time", "message_id", "lat", "lon")
    return grouping.latest_per_key(
        positions, ["vehicle_id"], ["event_time", "message_id"]
    )


def session_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored telemetry into session windows per radar and vehicle."""
    measures = {"readings": sessions.Measure(F.sum, F.lit(1))}
    return sessions.sessions(
        load_readings(spark, data_dir), RADAR_VEHICLE_KEY, Rules.gap, measures
    )


def group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each country's cities into a sorted array."""
    cities = read_table(spark, data_dir, "city_records")
    grouped = grouping.group_by_key(cities, ["country"], "city", "cities")
    return grouped.withColumn("city_count", F.size("cities").cast("bigint"))


def cogroup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup the cities of the atlas and census feeds by country."""
    cities = read_table(spark, data_dir, "city_records")
    inputs = {f"{feed}_cities": cities.filter(F.col("feed") == feed) for feed in FEEDS}
    return grouping.cogroup_by_key(inputs, ["country"], "city")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the messages of three topics, keeping duplicate deliveries."""
    topic_dfs = [
        read_table(spark, data_dir, topic).select(
            F.lit(topic).alias("topic"),
            "message_id",
            "event_time",
            F.lower(F.hex("payload")).alias("payload_hex"),
        )
        for topic in MERGED_TOPICS
    ]
    return rows.union_all(*topic_dfs)


def partition_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route city records by country and tag each with its output index, or null if rejected."""
    cities = read_table(spark, data_dir, "city_records")
    routed = routing.partition_by_category(cities, "country", COUNTRIES)
    indexed_dfs = [
        output.select(F.lit(index).cast("int").alias("output_index"), "country", "city")
        for index, output in [*enumerate(routed.outputs), (None, routed.rejects)]
    ]
    return rows.union_all(*indexed_dfs)


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of countries from literals and count the city records for each."""
    countries = create_literal_df(spark, COUNTRIES, "country string")
    counts = read_table(spark, data_dir, "city_records").groupBy("country").count()
    record_count = F.coalesce("count", F.lit(0)).alias("records")
    return countries.join(counts, "country", "left").select("country", record_count)
