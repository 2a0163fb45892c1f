"""Repair quarantined telemetry with quoting or field name casing errors so it can be replayed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from kerbline.functions.json import (
    ALLOW_DUPLICATE_KEYS_CONF,
    parse_single_object,
    try_decode_utf8,
)
from kerbline.operators.sessions import Measure, with_session_measures
from kerbline.plans.scratch import materialise
from kerbline.plans.shaping import with_column_no_pushdown
from kerbline.radar.passes import RADAR_VEHICLE_KEY, Rules, mean_speed, speed_measures
from kerbline.radar.readings import TELEMETRY_FORMAT
from kerbline.session import scoped_settings
from kerbline.sinks.topics import publish
from kerbline.sources.messages import decode
from kerbline.storage import Folder


def replay_repaired_messages(
    spark: SparkSession, quarantine_path: str, replay_topic: str
) -> None:
    """Publish the quarantined messages that ``mended`` makes valid, keeping their original ids.

    The quarantine is not modified. Messages already in the replay topic are skipped, as are those
    that were quarantined for their timing and need no repair.
    """
    Folder(spark, replay_topic).make()
    read_messages = spark.read.schema(TELEMETRY_FORMAT.envelope).parquet
    pending_df = read_messages(quarantine_path).join(
        read_messages(replay_topic), "message_id", "left_anti"
    )
    repaired_df = with_column_no_pushdown(
        pending_df, "mended", mended(F.col("payload"))
    ).filter("mended != payload")
    decoded_df = decode(
        repaired_df.drop("payload").withColumnRenamed("mended", "payload"),
        TELEMETRY_FORMAT,
    )
    valid_df = (
        decoded_df.filter(F.col("reason").isNull()).drop("record", "reason").distinct()
    )
    with scoped_settings(spark, ALLOW_DUPLICATE_KEYS_CONF):
        publish(valid_df, replay_topic)


def mended(payload: Column) -> Column:
    """Return the payload repaired to a standard JSON object, or null if it cannot be repaired.

    Two repairs are supported. Single quotes are replaced with double quotes if the payload has no
    double quotes. A missing telemetry field is filled from the field whose name matches it ignoring
    ASCII case, provided there is exactly one match.
    """
    text = try_decode_utf8(payload)
    text = F.when(text.contains('"'), text).otherwise(
        F.replace(text, F.lit("'"), F.lit('"'))
    )

    def build_missing_field(fields: Column, name: str) -> Column:
        matches = F.filter(
            F.map_entries(fields), lambda entry: entry["key"].rlike(rf"(?i)^{name}\z")
        )
        unique_match = F.when(F.size(matches) == 1, F.get(matches, 0))
        field_json = F.concat(
            F.lit(f'"{name}":'), F.to_json(unique_match["value"]), F.lit(",")
        )
        return F.when(unique_match["key"] != name, field_json)

    def add_missing_fields(fields: Column) -> Column:
        missing_fields = (
            build_missing_field(fields, field.name) for field in TELEMETRY_FORMAT.fields
        )
        original_body = F.substr(text, F.instr(text, "{") + 1)
        return F.concat_ws("", F.lit("{"), *missing_fields, original_body).cast(
            "binary"
        )

    return parse_single_object(
        text.cast("binary"), MapType(StringType(), VariantType()), add_missing_fields
    )


def match_repaired_readings_to_passes(
    readings_df: DataFrame, repaired_df: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return each repaired reading with the ``pass_start`` and ``avg_speed`` of its pass."""
    flagged_df = repaired_df.withColumn("repaired", F.lit(True))
    all_readings_df = materialise(
        flagged_df.unionByName(readings_df, allowMissingColumns=True)
    )
    measures = {"pass_start": Measure(F.min, F.col("event_time")), **speed_measures()}
    matched_df = with_session_measures(
        all_readings_df, RADAR_VEHICLE_KEY, rules.gap, measures
    ).filter("repaired")
    return matched_df.select(
        *flagged_df.columns, "pass_start", mean_speed().alias("avg_speed")
    )
