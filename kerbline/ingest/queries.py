"""Queries that run sources, codecs and sinks on a data directory and return the resulting rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.json import to_json_payload
from kerbline.ingest.jobs import run_relay, run_stream_to_table
from kerbline.plans.scratch import materialise, create_scratch_dir
from kerbline.radar.readings import with_lat_lon
from kerbline.radar.verdicts import VERDICT_FORMAT
from kerbline.sinks.console import print_rows
from kerbline.sinks.tables import TableLayout, scratch_table
from kerbline.sinks.topics import publish
from kerbline.sources.dataset import SCHEMAS, read_table, table_path
from kerbline.sources.messages import (
    ENVELOPE_SCHEMA,
    decode,
    get_valid_records,
    deduplicate_messages,
)
from kerbline.streaming.settings import build_replay_settings

# Single-column schema shared by name messages and their target table.
NAMES_SCHEMA = "nombre string"


def stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the name topic into a single-column table and return its contents."""
    table = scratch_table(spark, "names", TableLayout(NAMES_SCHEMA))
    topic = table_path(data_dir, "name_messages")
    settings = build_replay_settings(spark, quarantine=True)
    run_stream_to_table(spark, topic, table.name, NAMES_SCHEMA, settings)
    return table.read()


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the verdict topic as a stream and return every delivery."""
    output_topic = create_scratch_dir(spark, "topic")
    run_relay(
        spark,
        table_path(data_dir, "verdict_messages"),
        output_topic,
        build_replay_settings(spark),
    )
    return _read_deliveries(spark, output_topic)


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish name and verdict messages to one topic from two writers and return its contents."""
    topic = create_scratch_dir(spark, "topic")
    for source_table in ("name_messages", "verdict_messages"):
        publish(
            read_table(spark, data_dir, source_table), topic, commit_id=source_table
        )
    return _read_deliveries(spark, topic)


def append_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the city records to a table partitioned by feed and return its contents."""
    table = scratch_table(spark, "cities", TableLayout(SCHEMAS["city_records"], "feed"))
    table.append(read_table(spark, data_dir, "city_records"))
    return table.read()


def decode_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid verdict messages into deduplicated, typed records."""
    records = get_valid_records(
        decode(read_table(spark, data_dir, "verdict_messages"), VERDICT_FORMAT)
    )
    flattened = with_lat_lon(records, "coordinates").withColumnRenamed(
        "is_Ticketed", "is_ticketed"
    )
    return deduplicate_messages(flattened)


def encode_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each city record as a JSON string, including null fields."""
    cities = read_table(spark, data_dir, "city_records")
    return cities.select(
        to_json_payload(*cities.columns).cast("string").alias("message")
    )


def console_sink(
    spark: SparkSession, data_dir: str, console_rows: int | None = None
) -> DataFrame:
    """Print and return the number of city records per feed."""
    cities = read_table(spark, data_dir, "city_records")
    counts = cities.groupBy("feed").agg(F.count("*").alias("records"))
    return print_rows(materialise(counts), "City records by feed", console_rows)


def _read_deliveries(spark: SparkSession, topic: str) -> DataFrame:
    payload_hex = F.lower(F.hex("payload")).alias("payload_hex")
    return (
        spark.read.schema(ENVELOPE_SCHEMA)
        .parquet(topic)
        .select("message_id", "event_time", payload_hex)
    )
