"""Backfill the verdicts for a date range from stored telemetry."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import DAY, HOUR, utc_midnight, slot, utc_date
from kerbline.plans.scratch import materialise
from kerbline.plans.sizing import get_shuffle_partitions
from kerbline.radar.passes import RADAR_VEHICLE_KEY, Rules, compute_verdicts
from kerbline.radar.readings import parse_readings
from kerbline.session import scoped_settings
from kerbline.sinks.tables import Table, TableLayout
from kerbline.warehouse.history import pass_count, ticket_count

DAILY_VERDICTS_TABLE = TableLayout(
    "radar_id string, vehicle_id string, pass_start timestamp, event_time timestamp, "
    "readings bigint, avg_speed double, lat double, lon double, is_ticketed boolean, "
    "pass_date date",
    partition_by="pass_date",
)

_INITIAL_LOOKBACK = 2 * HOUR
_LOOKBACK_GROWTH_FACTOR = 12

_BUCKETS_PER_TASK = 8

# Ids take so few shuffle bytes that AQE coalescing would put too many of them in one task.
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def backfill(
    messages: DataFrame,
    table_name: str,
    first_day: date,
    last_day: date,
    rules: Rules = Rules(),
) -> None:
    """Recompute and overwrite an inclusive range of UTC days in a ``DAILY_VERDICTS_TABLE``.

    A pass is assigned to the day of its last reading. Days in the range that have no passes are
    cleared, and days outside it are left unchanged.
    """
    if last_day < first_day:
        raise ValueError("the last day lies before the first")
    table = Table(messages.sparkSession, table_name, DAILY_VERDICTS_TABLE)
    verdicts = _compute_verdicts_for_days(messages, first_day, last_day, rules).select(
        table.schema.names
    )
    table.replace_all(verdicts, scope=F.col("pass_date").between(first_day, last_day))


def compute_daily_totals(verdicts: DataFrame) -> DataFrame:
    """Aggregate the rows of a ``DAILY_VERDICTS_TABLE`` by radar and day."""
    return verdicts.groupBy("radar_id", "pass_date").agg(
        pass_count(),
        ticket_count(),
        F.sum("readings").alias("readings"),
        F.max("avg_speed").alias("max_avg_speed"),
    )


def _compute_verdicts_for_days(
    messages: DataFrame, first_day: date, last_day: date, rules: Rules
) -> DataFrame:
    """Compute verdicts from the date range plus a lookback, extended while a pass may be truncated."""
    end_time = utc_midnight(last_day) + DAY + rules.gap
    lookback = _INITIAL_LOOKBACK
    while True:
        start_time = utc_midnight(first_day) - lookback
        messages_in_range = messages.filter(
            F.col("event_time").between(start_time, end_time)
        )
        readings = parse_readings(
            messages_in_range, _choose_dedup_partition_keys(messages_in_range, rules)
        )
        verdicts = materialise(
            compute_verdicts(readings, rules)
            .withColumn("pass_date", utc_date("event_time"))
            .filter(F.col("pass_date").between(first_day, last_day))
        )
        if verdicts.filter(F.col("pass_start") < start_time + rules.gap).isEmpty():
            return verdicts
        lookback *= _LOOKBACK_GROWTH_FACTOR


def _choose_dedup_partition_keys(
    messages: DataFrame, rules: Rules
) -> list[Column | str]:
    """Return the first grouping keys of ``compute_verdicts`` if safe to deduplicate by, else ``[]``.

    The keys are unsafe if a message id spans two groups, or if skew could make a group larger than
    an average task's input, as with a burst of duplicates or a stuck clock. Both checks use only
    message metadata, so no payload is read.
    """
    time_bucket = slot("event_time", rules.gap)
    num_partitions = get_shuffle_partitions(messages)
    hash_bucket = F.pmod(
        F.hash("radar_id", time_bucket), F.lit(_BUCKETS_PER_TASK * num_partitions)
    )
    message_stats = messages.groupBy("message_id").agg(
        (F.min(time_bucket) != F.max(time_bucket)).alias("strays"),
        F.count("*").alias("rows"),
        F.min(hash_bucket).alias("bucket"),
    )
    bucket_stats = message_stats.groupBy("bucket").agg(
        F.bool_or("strays").alias("strays"), F.sum("rows").alias("rows")
    )
    is_skewed = F.max("rows") > F.sum("rows") / num_partitions
    with scoped_settings(messages.sparkSession, _NO_COALESCE_CONF):
        (is_unsafe,) = bucket_stats.agg(F.bool_or("strays") | is_skewed).first()
    return [] if is_unsafe else [*RADAR_VEHICLE_KEY, time_bucket]
