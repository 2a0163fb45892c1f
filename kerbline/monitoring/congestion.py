"""Detect congestion episodes: consecutive windows in which a section's mean speed is low."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    MICROSECOND,
    MINUTE,
    to_interval_string,
    shift_timestamp,
    resolve_window_time_column,
)
from kerbline.operators.sessions import Measure, build_agg_exprs, sessions
from kerbline.radar.passes import mean_speed, speed_measures
from kerbline.radar.readings import stream_readings
from kerbline.sinks.tables import Table, TableLayout
from kerbline.streaming.job import StreamJob
from kerbline.streaming.settings import StreamSettings

EPISODES_TABLE = TableLayout(
    "radar_id string, episode_start timestamp, episode_end timestamp, readings bigint, "
    "mean_speed double"
)

WINDOW = 5 * MINUTE
CONGESTION_THRESHOLD_KMH = 20.0


def congestion_episodes(
    readings: DataFrame,
    size: timedelta = WINDOW,
    slow_below: float = CONGESTION_THRESHOLD_KMH,
) -> DataFrame:
    """Merge each radar's adjacent slow windows into episodes, for batch or streaming readings."""
    time_col, time_offset = resolve_window_time_column(readings, "event_time")
    window = F.window(
        time_col,
        to_interval_string(size),
        startTime=to_interval_string(time_offset % size),
    )
    slow_windows = (
        readings.groupBy("radar_id", window)
        .agg(*build_agg_exprs(speed_measures()))
        .filter(mean_speed() < slow_below)
        .select("radar_id", *speed_measures(), F.window_time("window").alias(time_col))
        .withColumn("last_instant", shift_timestamp(time_col, -time_offset))
    )
    sums = {name: Measure(F.sum, F.col(name)) for name in speed_measures()}
    return sessions(
        slow_windows, ["radar_id"], size + MICROSECOND, sums, "last_instant"
    ).select(
        "radar_id",
        shift_timestamp("first_time", MICROSECOND - size).alias("episode_start"),
        shift_timestamp("last_time", MICROSECOND).alias("episode_end"),
        "readings",
        mean_speed().alias("mean_speed"),
    )


def run_congestion_watch(
    spark: SparkSession,
    telemetry: str,
    table_name: str,
    settings: StreamSettings,
    size: timedelta = WINDOW,
    slow_below: float = CONGESTION_THRESHOLD_KMH,
) -> StreamJob:
    """Append each congestion episode to an existing ``EPISODES_TABLE`` once it has ended."""
    table = Table(spark, table_name, EPISODES_TABLE)
    job = StreamJob(spark, "congestion", settings)
    episodes = congestion_episodes(stream_readings(job, telemetry), size, slow_below)
    return job.run(episodes, lambda batch: table.append(batch.rows, batch.commit_id))
