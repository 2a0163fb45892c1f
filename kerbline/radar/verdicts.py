"""Serialise verdicts and publish them to the topic shared by all cameras."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType

from kerbline.functions.json import to_json_payload
from kerbline.functions.numbers import finite_or_null, is_finite, is_finite_pair
from kerbline.plans.scratch import materialise
from kerbline.radar.passes import split_outcomes
from kerbline.sinks.topics import publish
from kerbline.sources.messages import (
    ENVELOPE_SCHEMA,
    Field,
    MessageFormat,
    is_not_empty,
)

# Verdict message schema. Field names and casing must match what the topic's consumers expect.
VERDICT_FORMAT = MessageFormat(
    [
        Field("radar_id", StringType(), is_not_empty),
        Field("vehicle_id", StringType(), is_not_empty),
        Field("avg_speed", DoubleType(), is_finite),
        Field("coordinates", ArrayType(DoubleType()), is_finite_pair),
        Field("is_Ticketed", BooleanType()),
        Field("license_plate", StringType(), required=False),
        Field("image_url", StringType(), required=False),
    ]
)

# Verdicts can be reissued. For each pass, the latest message by broker arrival time is used.
VERDICT_KEY = ("radar_id", "vehicle_id", "event_time")
ISSUE_ORDER = ("arrival_time", "message_id")

PASS_ENVELOPE_SCHEMA = f"{ENVELOPE_SCHEMA}, pass_start timestamp, pass_end timestamp"
ROUTED_ENVELOPE_SCHEMA = f"{ENVELOPE_SCHEMA}, route string"


def build_verdict_payload(coordinates: Column, *extra_fields: str) -> Column:
    """Serialise a row's verdict to JSON, replacing NaN and infinite values with null."""
    return to_json_payload(
        "radar_id",
        "vehicle_id",
        finite_or_null("avg_speed").alias("avg_speed"),
        F.transform(coordinates, finite_or_null).alias("coordinates"),
        F.col("is_ticketed").alias("is_Ticketed"),
        "license_plate",
        "image_url",
        *extra_fields,
    )


def build_pass_messages(
    verdicts_df: DataFrame, publication_name: str, *extra_fields: str
) -> DataFrame:
    """Build a message for each pass verdict in the given publication.

    The message id is a hash of ``publication_name``, the pass start and the payload. Retries
    produce the same id, while corrected or reissued verdicts are not mistaken for duplicates.
    """
    payload = build_verdict_payload(F.array("lat", "lon"), *extra_fields).alias(
        "payload"
    )
    messages_df = verdicts_df.select("event_time", payload, "pass_start", "pass_end")
    return messages_df.withColumn(
        "message_id", F.xxhash64(F.lit(publication_name), "pass_start", "payload")
    )


def publish_stored_verdicts(history_df: DataFrame, topic: str, batch_name: str) -> None:
    """Publish decided warehouse verdicts, writing fined and non-fined outcomes separately.

    The verdict id is used as the message id. Publishing is idempotent per ``batch_name``.
    """
    decided_df = history_df.filter(F.col("is_ticketed").isNotNull()).dropDuplicates(
        ["verdict_id"]
    )
    for route, verdicts_df in split_outcomes(materialise(decided_df)).items():
        messages_df = verdicts_df.select(
            F.col("verdict_id").alias("message_id"),
            "event_time",
            build_verdict_payload(F.col("coordinates")).alias("payload"),
            F.lit(route).alias("route"),
        )
        publish(messages_df, topic, f"{batch_name}-{route}")
