"""Windowed totals with a watermark based on broker arrival order and a table for late readings.

Spark's built-in watermark only advances between micro-batches and silently drops late rows, so
what it drops depends on how the input is batched. Here a window closes on arrival of the first
reading whose event time reaches the window end plus the allowed lateness, regardless of batch
boundaries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import shift_timestamp, slot, time_bucket_start
from kerbline.operators.sequences import with_running_aggregate
from kerbline.plans.scratch import materialise
from kerbline.sensors.totals import FIXED_WINDOW_SIZE, TEMPERATURE_FORMAT, TOTALS_TABLE
from kerbline.sinks.tables import Table, TableLayout
from kerbline.sources.literals import create_literal_df
from kerbline.streaming.carryover import VersionedState
from kerbline.streaming.event_clock import END_OF_TIME
from kerbline.streaming.job import StreamJob
from kerbline.streaming.outputs import MicroBatch
from kerbline.streaming.settings import StreamSettings

DROPPED_TABLE = TableLayout(
    "message_id bigint, sensor_id bigint, event_time timestamp, arrival_time timestamp, "
    "temp bigint, window_start timestamp"
)

# reached_at is the arrival time, in microseconds, at which the watermark first entered the window.
_OPEN_WINDOWS_SCHEMA = "window bigint, reached_at bigint, total bigint, readings bigint"


def run_closing_totals(
    spark: SparkSession,
    topic: str,
    totals_table: str,
    dropped_table: str,
    settings: StreamSettings,
    size: timedelta = FIXED_WINDOW_SIZE,
) -> StreamJob:
    """Append each window's total to a ``TOTALS_TABLE`` and late readings to a ``DROPPED_TABLE``.

    The topic's files are expected in arrival order. Even if they are out of order, an emitted
    window is never reopened.
    """
    totals_sink = Table(spark, totals_table, TOTALS_TABLE)
    dropped_sink = Table(spark, dropped_table, DROPPED_TABLE)
    job = StreamJob(spark, "closing-totals", settings)
    window_state = VersionedState(job, "open-windows", _OPEN_WINDOWS_SCHEMA)
    event_window = slot("event_time", size)
    watermark_window = slot(
        shift_timestamp("event_time", -(settings.lateness or timedelta())), size
    )
    window_start = time_bucket_start(F.col("window"), size)

    def process_batch(batch: MicroBatch) -> None:
        readings = batch.rows.filter(~F.col("is_tick")).withColumn(
            "window", event_window
        )
        windows = _with_closing_times(
            readings, window_state.before(batch), watermark_window, size
        )
        joined_df = readings.join(windows.select("window", "closed_at"), "window")
        is_late = F.coalesce(
            F.unix_micros("arrival_time") > F.col("closed_at"), F.lit(False)
        )

        late_df = joined_df.filter(is_late).withColumn("window_start", window_start)
        dropped_sink.append(late_df.select(dropped_sink.schema.names), batch.commit_id)

        on_time_df = joined_df.filter(~is_late).select(
            "window", F.col("temp").alias("total"), F.lit(1).alias("readings")
        )
        totals_df = _merge_window_totals(windows.drop("closed_at"), on_time_df)
        first_open = _find_first_open_window(batch.rows, windows, watermark_window)
        if first_open is None:
            window_state.save(batch, totals_df)
            return
        closed_df = totals_df.filter(
            (F.col("window") < first_open) & (F.col("readings") > 0)
        )
        bounds = {
            "window_start": window_start,
            "window_end": shift_timestamp(window_start, size),
        }
        totals_sink.append(
            closed_df.withColumns(bounds).select(totals_sink.schema.names),
            batch.commit_id,
        )

        # The sentinel's reached_at precedes every arrival, so earlier windows can never reopen.
        sentinel_df = create_literal_df(
            spark, [(first_open, -END_OF_TIME, None, None)], _OPEN_WINDOWS_SCHEMA
        )
        window_state.save(
            batch,
            totals_df.filter(F.col("window") >= first_open).unionByName(sentinel_df),
        )

    messages = job.clock.with_ticks(
        job.deliveries(topic, TEMPERATURE_FORMAT), "event_time"
    )
    return job.run(messages, lambda batch: process_batch(job.accepted(batch)))


def summarize_kept_and_dropped(
    totals_df: DataFrame, dropped_df: DataFrame
) -> DataFrame:
    """Return the ``total`` and the ``kept`` and ``dropped`` counts of each window with readings."""
    return (
        totals_df.unionByName(
            dropped_df.select("window_start", "message_id"), allowMissingColumns=True
        )
        .groupBy("window_start")
        .agg(
            F.max("total").alias("total"),
            F.coalesce(F.max("readings"), F.lit(0)).alias("kept"),
            F.count("message_id").alias("dropped"),
        )
    )


def _merge_window_totals(windows: DataFrame, updates: DataFrame) -> DataFrame:
    return (
        windows.unionByName(updates, allowMissingColumns=True)
        .groupBy("window")
        .agg(
            F.min("reached_at").alias("reached_at"),
            F.try_sum("total").alias("total"),
            F.sum("readings").alias("readings"),
        )
    )


def _with_closing_times(
    readings: DataFrame,
    previous_state: DataFrame,
    watermark_window: Column,
    size: timedelta,
) -> DataFrame:
    """Return all windows from the state and the batch, with a ``closed_at`` column.

    ``closed_at`` is the arrival time at which the watermark first entered a later window.
    """
    watermarks = readings.select(
        watermark_window.alias("window"),
        F.unix_micros("arrival_time").alias("reached_at"),
    )
    batch_windows = watermarks.unionByName(
        readings.select("window"), allowMissingColumns=True
    )
    merged_df = _merge_window_totals(previous_state, batch_windows).withColumn(
        "start", time_bucket_start(F.col("window"), size)
    )
    closing_times = with_running_aggregate(
        merged_df,
        [],
        "start",
        "reached_at",
        F.min,
        "closed_at",
        strictly_earlier=True,
        backwards=True,
    )
    return materialise(closing_times.drop("start"))


def _find_first_open_window(
    batch_df: DataFrame, windows: DataFrame, watermark_window: Column
) -> int | None:
    """Return the window before which all windows are final, or None if there is none yet.

    The batch's last arrival does not close any window yet, because the next batch may contain more
    rows with the same arrival time.
    """
    last_arrival, max_tick_window = batch_df.agg(
        F.max(F.unix_micros("arrival_time")),
        F.max(F.when(F.col("is_tick"), watermark_window)),
    ).first()
    is_before_last_arrival = F.col("reached_at") < (
        END_OF_TIME if last_arrival is None else last_arrival
    )
    max_reached_window = (
        windows.filter(is_before_last_arrival).agg(F.max("window")).first()[0]
    )
    return max(
        (
            window
            for window in (max_tick_window, max_reached_window)
            if window is not None
        ),
        default=None,
    )
