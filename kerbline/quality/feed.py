"""Schema drift and delivery quality checks for the camera telemetry feed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from kerbline.functions.clock import (
    to_micros,
    micros_between,
    seconds_between,
    utc_date,
)
from kerbline.functions.json import (
    ALLOW_DUPLICATE_KEYS_CONF,
    json_type,
    parse_single_object,
)
from kerbline.operators.sequences import with_running_aggregate
from kerbline.operators.sessions import Measure
from kerbline.plans.scratch import materialise
from kerbline.radar.passes import RADAR_VEHICLE_KEY, Rules, classify_speed, find_passes
from kerbline.radar.readings import TELEMETRY_FORMAT
from kerbline.session import scoped_settings
from kerbline.sources.messages import decode


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Report message count, camera count and first/last seen per top-level field and JSON type.

    Messages are pre-aggregated by payload schema, which has low cardinality, so only the
    aggregated rows need to be exploded into fields.
    """

    def describe_field(entry: Column) -> Column:
        field_type = json_type(entry["value"])
        return F.struct(entry["key"].alias("field_name"), field_type.alias("json_type"))

    payload_schema = parse_single_object(
        F.col("payload"),
        MapType(StringType(), VariantType()),
        lambda fields: F.transform(F.map_entries(fields), describe_field),
    )
    schema_stats = (
        messages.select(
            "message_id", "radar_id", "event_time", payload_schema.alias("shape")
        )
        .distinct()
        .groupBy("radar_id", "shape")
        .agg(
            F.count("*").alias("messages"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    with scoped_settings(messages.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        schema_stats = materialise(schema_stats)
    return (
        schema_stats.select("*", F.inline(F.array_distinct("shape")))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.count_distinct("radar_id").alias("radars"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def compute_feed_health(
    messages: DataFrame, late_threshold: timedelta = Rules.gap
) -> DataFrame:
    """Compute deliveries, lag and invalid, late and out-of-order counts per camera and day.

    A message is out of order if one that arrived strictly earlier has a later event time.
    """
    is_invalid = F.col("reason").isNotNull().alias("is_invalid")
    deduplicated = materialise(
        decode(messages, TELEMETRY_FORMAT)
        .groupBy("message_id", "radar_id", "event_time", "arrival_time", is_invalid)
        .agg(F.count("*").alias("deliveries"))
    )
    with_running_max = with_running_aggregate(
        deduplicated,
        ["radar_id"],
        "arrival_time",
        "event_time",
        F.max,
        "newest_before",
        strictly_earlier=True,
    )
    lag_micros = micros_between("event_time", "arrival_time")
    return with_running_max.groupBy(
        "radar_id", utc_date("event_time").alias("event_date")
    ).agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("messages"),
        F.count_if("is_invalid").alias("invalid"),
        F.count_if(lag_micros > to_micros(late_threshold)).alias("late"),
        F.count_if(F.col("newest_before") > F.col("event_time")).alias("out_of_order"),
        F.max(lag_micros).alias("max_lag_us"),
    )


def find_resent_readings(readings: DataFrame) -> DataFrame:
    """Find duplicate readings resent under new message ids, which bias the mean speed."""
    return (
        readings.groupBy(*RADAR_VEHICLE_KEY, "event_time", "speed", "lat", "lon")
        .agg(F.min("message_id").alias("first_message_id"), F.count("*").alias("sends"))
        .filter(F.col("sends") > 1)
    )


def compute_lateness_tradeoff(
    readings: DataFrame,
    wait_seconds: Sequence[int] = (15, 60, 300, 1800, 3600, 21600),
    rules: Rules = Rules(),
) -> DataFrame:
    """For each candidate allowed lateness, count the passes evaluated on incomplete data.

    A pass is incomplete if any of its readings arrives more than ``wait_seconds`` after it ends.
    """
    passes = find_passes(
        readings, rules.gap, {"whole_at": Measure(F.max, F.col("arrival_time"))}
    )
    is_incomplete = seconds_between("pass_end", "whole_at") > F.col("wait_seconds")
    return (
        classify_speed(passes, rules.limit)
        .withColumn("wait_seconds", F.explode(F.lit(sorted(set(wait_seconds)))))
        .groupBy("wait_seconds")
        .agg(
            F.count("*").alias("passes"),
            F.count_if(is_incomplete).alias("incomplete_passes"),
            F.count_if(is_incomplete & F.col("is_ticketed")).alias(
                "incomplete_tickets"
            ),
        )
    )
