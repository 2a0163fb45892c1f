"""Low-latency speed radar that publishes each verdict as soon as its pass closes.

Windowing uses the broker's arrival time. A reading keeps its pass open until one gap after its
event time, and any reading that arrives for the pass before then is included, regardless of its
delay. This depends only on the messages, so a replay gives the same verdicts as a live run that
consumes them in arrival order. A message consumed only after one with a later or equal arrival
time is treated as late data.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    SECOND,
    STREAM_TIME_COLUMN,
    to_micros,
    micros_between,
    shift_timestamp,
)
from kerbline.radar.evidence import PlateSource, with_evidence
from kerbline.radar.passes import (
    RADAR_VEHICLE_KEY,
    Rules,
    classify_speed,
    mean_speed,
    speed_measures,
)
from kerbline.radar.readings import stream_readings
from kerbline.radar.verdicts import build_pass_messages
from kerbline.sinks.files import append_files
from kerbline.sinks.topics import publish
from kerbline.streaming.carryover import VersionedState
from kerbline.streaming.job import StreamJob
from kerbline.streaming.outputs import MicroBatch
from kerbline.streaming.settings import StreamSettings

_CLOSED_PASSES_SCHEMA = (
    "radar_id string, vehicle_id string, closed_at bigint, pass_end timestamp"
)


def run_low_latency_radar(
    spark: SparkSession,
    telemetry: str,
    output_topic: str,
    plates: PlateSource,
    settings: StreamSettings,
    radar_id: str | None = None,
    rules: Rules = Rules(),
) -> StreamJob:
    """Publish a final verdict as each pass closes, using the photos uploaded by then.

    Readings that arrive after their pass has closed are dropped. They are recorded in the
    checkpoint's ``dropped`` directory by vehicle, ``first_time``, ``last_time`` and number of
    ``readings``.
    """
    # Stored files may be out of order, so a replay keeps its measured lateness.
    lateness = None if settings.lateness is None else timedelta()
    low_latency_settings = replace(settings, lateness=lateness, trigger_interval=SECOND)
    job = StreamJob(spark, "low-latency-radar", low_latency_settings)
    closed_passes_state = VersionedState(job, "just-closed", _CLOSED_PASSES_SCHEMA)

    def publish_batch(batch: MicroBatch) -> None:
        closed_passes = closed_passes_state.before(batch)
        closed_passes = closed_passes.unionByName(
            batch.rows.select(closed_passes.columns).dropna()
        )
        bursts = _with_is_pass(batch.rows, closed_passes, rules.gap)
        verdicts = classify_speed(_build_passes(bursts, rules.gap), rules.limit)
        verdicts = with_evidence(verdicts, replace(plates, upload_wait=timedelta()))
        publish(
            build_pass_messages(verdicts, batch.commit_id),
            output_topic,
            batch.commit_id,
        )
        append_files(
            _get_dropped_readings(bursts, rules.gap),
            f"{settings.checkpoint}/dropped",
            batch.commit_id,
        )
        max_closed_at = closed_passes.select(F.max("closed_at")).scalar()
        closed_passes_state.save(
            batch,
            closed_passes.filter(
                F.col("closed_at") >= max_closed_at - to_micros(rules.gap)
            ),
        )

    readings = stream_readings(job, telemetry, radar_id, time="arrival_time")
    return job.run(_aggregate_bursts(readings, rules.gap), publish_batch)


def _aggregate_bursts(readings: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate each vehicle's readings into bursts (session windows on arrival time).

    On-time readings are summed. Readings delayed by ``gap`` or more are collected in ``overdue``:
    they cannot open a pass and are only included if they fall into an open one.
    """
    delay_micros = F.greatest(micros_between("event_time", "arrival_time"), F.lit(0))
    is_on_time = delay_micros < to_micros(gap)
    # Spark merges adjacent sessions and ignores zero-length ones, hence the -1 and the minimum of 1.
    timeout_micros = F.greatest(to_micros(gap) - delay_micros - 1, F.lit(1))
    timeout_seconds = timeout_micros.cast("decimal(18, 0)") / to_micros(SECOND)
    timed_location = F.struct("event_time", "message_id", "lat", "lon")
    sums = (
        F.sum(F.when(is_on_time, m.value)).alias(name)
        for name, m in speed_measures().items()
    )
    return (
        readings.groupBy(
            *RADAR_VEHICLE_KEY,
            F.session_window(STREAM_TIME_COLUMN, F.make_interval(secs=timeout_seconds)),
        )
        .agg(
            *sums,
            F.max(
                F.when(is_on_time, F.unix_micros("arrival_time") + timeout_micros)
            ).alias("closed_at"),
            F.min(F.when(is_on_time, F.col("event_time"))).alias("first_time"),
            F.max(F.when(is_on_time, timed_location)).alias("last"),
            F.collect_list(F.when(~is_on_time, F.struct("event_time", "speed"))).alias(
                "overdue"
            ),
        )
        .withColumn("pass_end", shift_timestamp("last.event_time", gap))
        .drop("session_window")
    )


def _with_is_pass(
    bursts: DataFrame, closed_passes: DataFrame, gap: timedelta
) -> DataFrame:
    """Add ``is_pass``: whether a burst extends beyond the pass that closed just before it."""
    window = Window.partitionBy(*RADAR_VEHICLE_KEY).orderBy("closed_at")
    closed_within_gap = F.col("closed_at") - F.lag("closed_at").over(
        window
    ) <= to_micros(gap)
    within_previous_pass = shift_timestamp("pass_end", -gap) < F.lag("pass_end").over(
        window
    )
    is_pass = ~F.coalesce(closed_within_gap & within_previous_pass, F.lit(False))
    pass_flags = closed_passes.select(
        *RADAR_VEHICLE_KEY, "closed_at", is_pass.alias("is_pass")
    )
    return bursts.join(pass_flags, [*RADAR_VEHICLE_KEY, "closed_at"], "left").fillna(
        False, "is_pass"
    )


def _belongs_to_pass(reading: Column, gap: timedelta) -> Column:
    return F.col("is_pass") & (
        reading["event_time"] > shift_timestamp("first_time", -gap)
    )


def _build_passes(bursts: DataFrame, gap: timedelta) -> DataFrame:
    def add_overdue_to_sum(name: str) -> Column:
        def add_reading(acc: Column, reading: Column) -> Column:
            return acc + speed_measures(reading["speed"])[name].value

        return F.aggregate("joined", F.col(name), add_reading)

    accepted_overdue = F.sort_array(
        F.filter("overdue", lambda reading: _belongs_to_pass(reading, gap))
    )
    return (
        bursts.filter("is_pass")
        .withColumn("joined", accepted_overdue)
        .withColumns({name: add_overdue_to_sum(name) for name in speed_measures()})
        .select(
            *RADAR_VEHICLE_KEY,
            F.least("first_time", F.array_min("joined.event_time")).alias("pass_start"),
            "pass_end",
            "last.event_time",
            mean_speed().alias("avg_speed"),
            "last.lat",
            "last.lon",
        )
    )


def _get_dropped_readings(bursts: DataFrame, gap: timedelta) -> DataFrame:
    dropped_times = F.filter(
        "overdue", lambda reading: ~_belongs_to_pass(reading, gap)
    )["event_time"]
    dropped_overdue = bursts.withColumn("at", F.explode(dropped_times))
    dropped_bursts = bursts.filter(~F.col("is_pass") & F.col("readings").isNotNull())
    return (
        dropped_bursts.select(
            *RADAR_VEHICLE_KEY, "first_time", "last.event_time", "readings"
        )
        .union(dropped_overdue.select(*RADAR_VEHICLE_KEY, "at", "at", F.lit(1)))
        .withColumnRenamed("event_time", "last_time")
    )
