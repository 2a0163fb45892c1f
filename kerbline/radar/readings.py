"""Parse the valid messages of the cameras' telemetry topic into readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from kerbline.functions.numbers import is_finite, is_finite_pair
from kerbline.sources.dataset import SCHEMAS, read_table_balanced
from kerbline.sources.messages import (
    Field,
    MessageFormat,
    decode,
    is_not_empty,
    get_valid_records,
    deduplicate_messages,
)
from kerbline.streaming.job import StreamJob

TELEMETRY_FORMAT = MessageFormat(
    fields=[
        Field("vehicle_id", StringType(), is_not_empty),
        Field("speed", DoubleType(), is_finite),
        Field("location", ArrayType(DoubleType()), is_finite_pair),
    ],
    envelope=SCHEMAS["telemetry_messages"],
)

# Speeds outside this range pass validation but are implausible for a road vehicle.
PLAUSIBLE_KMH_RANGE = (0, 150)


def with_lat_lon(df: DataFrame, location_col: str) -> DataFrame:
    """Replace a ``[latitude, longitude]`` column with ``lat`` and ``lon``, null where absent."""
    return df.withColumns(
        {"lat": F.get(location_col, 0), "lon": F.get(location_col, 1)}
    ).drop(location_col)


def parse_readings(
    messages: DataFrame, grouping_keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Parse stored telemetry into deduplicated readings: envelope, vehicle, speed, lat and lon.

    Pass the downstream ``grouping_keys`` to avoid an extra shuffle; see ``deduplicate_messages``.
    """
    records = get_valid_records(decode(messages, TELEMETRY_FORMAT))
    return deduplicate_messages(with_lat_lon(records, "location"), grouping_keys)


def stream_readings(
    job: StreamJob, topic: str, radar_id: str | None = None, time: str = "event_time"
) -> DataFrame:
    """Stream deduplicated readings from one or all cameras, watermarked on the ``time`` column."""
    radar_filter = None if radar_id is None else F.col("radar_id") == radar_id
    return with_lat_lon(
        job.records(topic, TELEMETRY_FORMAT, radar_filter, time), "location"
    )


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_readings(read_table_balanced(spark, data_dir, "telemetry_messages"))
