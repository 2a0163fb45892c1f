"""Read tables from a data directory, each stored as a ``<table>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans.sizing import estimate_input_bytes
from kerbline.sources.messages import ENVELOPE_SCHEMA

SCHEMAS = {
    "telemetry_messages": f"{ENVELOPE_SCHEMA}, radar_id string",
    "temperature_messages": f"{ENVELOPE_SCHEMA}, sensor_id bigint",
    "verdict_messages": ENVELOPE_SCHEMA,
    "name_messages": ENVELOPE_SCHEMA,
    "vehicle_photos": (
        "photo_id bigint, radar_id string, vehicle_id string, captured_at timestamp, "
        "uploaded_at timestamp, image_url string, image_bytes binary"
    ),
    "glyph_model": "glyph string, pixels binary",
    "road_sections": (
        "radar_id string, district string, "
        "start_lat double, start_lon double, end_lat double, end_lon double"
    ),
    "verdict_history": (
        "verdict_id bigint, radar_id string, vehicle_id string, event_time timestamp, "
        "avg_speed double, coordinates array<double>, is_ticketed boolean, "
        "license_plate string, image_url string"
    ),
    "text_detections": (
        "detection_id bigint, image_url string, detected_at timestamp, texts array<string>"
    ),
    "plate_reviews": (
        "review_id bigint, image_url string, reviewed_at timestamp, plate string, "
        "plate_at struct<band: int, cell: int>"
    ),
    "city_records": "feed string, country string, city string",
    "events": "event_id bigint, user_id bigint, event_type string, value double",
    "documents": "doc_id bigint, text string",
}

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_table_balanced(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table whose rows are expensive to process, such as JSON, text or images.

    A table too small to give every core an input split is repartitioned by its ID (the first
    column). Larger tables keep their input partitioning.
    """
    df = read_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    if estimate_input_bytes(df) < num_cores * _MIN_SPLIT_BYTES:
        return df.repartition(num_cores, df.columns[0])
    return df
