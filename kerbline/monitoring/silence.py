"""Alerts for cameras that have stopped sending messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import MINUTE, to_micros, micros_between
from kerbline.operators.sessions import aggregate_bucket_spans, merge_spans
from kerbline.plans.scratch import materialise
from kerbline.radar.readings import TELEMETRY_FORMAT
from kerbline.sinks.upserts import KeyedLayout, KeyedTable
from kerbline.streaming.carryover import VersionedState
from kerbline.streaming.event_clock import END_OF_TIME
from kerbline.streaming.job import StreamJob
from kerbline.streaming.outputs import MicroBatch
from kerbline.streaming.settings import StreamSettings

OPEN, CLOSED = "open", "closed"

_ALERT_COLUMNS = ("radar_id", "silent_since", "resumed_at", "status")
_ACTIVE_PERIODS_SCHEMA = "radar_id string, first_time timestamp, last_time timestamp"


def _aggregate_net_changes(rows: DataFrame) -> DataFrame:
    """Sum ``change`` per alert (1 raises it, -1 retracts it) and drop alerts that net to zero."""
    return (
        rows.groupBy(*_ALERT_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


SILENCE_ALERTS_TABLE = KeyedLayout(
    "radar_id string, silent_since timestamp, resumed_at timestamp, change bigint, status string",
    partition_by="status",
    resolve=_aggregate_net_changes,
)


def run_silence_alerts(
    spark: SparkSession,
    telemetry: str,
    table_name: str,
    settings: StreamSettings,
    silence: timedelta = 30 * MINUTE,
) -> StreamJob:
    """Keep an existing ``SILENCE_ALERTS_TABLE`` up to date, treating any message as a heartbeat.

    An alert opens as soon as the other cameras' messages, or the job's clock, are ``silence`` ahead
    of a camera's last message, and closes with its next one. The job does not wait for late data: a
    late message showing that the camera was active corrects or retracts the alert. Payloads are
    never read. The state is one row per camera, and only changed alerts are written.
    """
    table = KeyedTable(spark, table_name, SILENCE_ALERTS_TABLE)
    job = StreamJob(spark, "silence-alerts", settings)
    lifetime_state = VersionedState(job, "lifetimes", _ACTIVE_PERIODS_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        batch_spans = aggregate_bucket_spans(batch.rows, ["radar_id"], silence, {})
        lifetimes = lifetime_state.before(batch)
        batch_spans = materialise(batch_spans.drop("cell"))
        (min_micros,) = batch_spans.agg(F.min(F.unix_micros("first_time"))).first()
        min_time = F.timestamp_micros(F.lit(min_micros))
        affected_alerts = table.read().filter(
            (F.col("status") == OPEN) | (F.col("resumed_at") > min_time)
        )
        active_periods = merge_spans(
            batch_spans.unionByName(
                _compute_active_periods(lifetimes, affected_alerts)
            ),
            ["radar_id"],
            silence,
            {},
        )
        new_alerts = silences(materialise(active_periods), silence).withColumn(
            "change", F.lit(1)
        )
        table.upsert(
            affected_alerts.withColumn("change", F.lit(-1)).unionByName(new_alerts),
            batch.commit_id,
        )
        bounds = F.min("first_time").alias("first_time"), F.max("last_time").alias(
            "last_time"
        )
        lifetime_state.save(
            batch, lifetimes.unionByName(batch_spans).groupBy("radar_id").agg(*bounds)
        )

    # Clock ticks act as a camera with a null id. Exclude END_OF_TIME so draining raises no alerts.
    heartbeats = job.clock.with_ticks(
        job.source(telemetry, TELEMETRY_FORMAT.envelope), "event_time"
    )
    live_heartbeats = heartbeats.filter(F.unix_micros("event_time") < END_OF_TIME)
    return job.run(live_heartbeats.select("radar_id", "event_time"), process_batch)


def silences(active_periods: DataFrame, silence: timedelta) -> DataFrame:
    """Return gaps of at least ``silence`` between or after each camera's active periods."""
    now = active_periods.select(F.max("last_time")).scalar()
    resumed_at = F.lead("first_time").over(
        Window.partitionBy("radar_id").orderBy("first_time")
    )
    return (
        active_periods.select(
            "radar_id",
            F.col("last_time").alias("silent_since"),
            resumed_at.alias("resumed_at"),
        )
        .filter(F.col("radar_id").isNotNull())
        .filter(
            micros_between("silent_since", F.coalesce("resumed_at", now))
            >= to_micros(silence)
        )
        .withColumn(
            "status", F.when(F.col("resumed_at").isNull(), OPEN).otherwise(CLOSED)
        )
    )


def _compute_active_periods(lifetimes: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the periods from each camera's first to last message, excluding the alerts' gaps."""
    closed_gaps = alerts.filter(F.col("status") == CLOSED).select(
        "radar_id", "silent_since", "resumed_at"
    )
    period_ends = closed_gaps.union(
        lifetimes.select("radar_id", "last_time", F.lit(None))
    )
    resumed_at = F.lag("resumed_at").over(
        Window.partitionBy("radar_id").orderBy("silent_since")
    )
    return period_ends.join(lifetimes, "radar_id").select(
        "radar_id",
        F.coalesce(resumed_at, "first_time").alias("first_time"),
        F.col("silent_since").alias("last_time"),
    )
