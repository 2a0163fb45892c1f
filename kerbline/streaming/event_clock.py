"""Advance a job's watermark when no messages arrive.

Spark's watermark tracks the latest event time, so the last windows of an idle or finished stream
never close. Each job therefore also reads clock ticks (heartbeats) from its checkpoint directory.
"""

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    STREAM_TIME_COLUMN,
    to_interval_string,
    to_micros,
    to_stream_time,
)
from kerbline.storage import Folder

# Sentinel timestamp in epoch microseconds, tens of thousands of years after any real event.
END_OF_TIME = 2**61

_EPOCH = datetime.fromtimestamp(0, timezone.utc)
_FINAL_TICK = "end"


class EventClock:
    """Clock ticks for the job that owns ``checkpoint``. Other processes may also write ticks."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._folder = Folder(spark, checkpoint).child("clock")

    def advance(self, timestamp: datetime) -> None:
        """Advance event time as if every input had an event at this timezone-aware timestamp."""
        self._folder.write_text(uuid.uuid4().hex, str(to_micros(timestamp - _EPOCH)))

    def end(self) -> None:
        """Mark the input as complete, which closes every window."""
        if not self.has_ended():
            self._folder.write_text(_FINAL_TICK, str(END_OF_TIME))

    def has_ended(self) -> bool:
        return self._folder.has(_FINAL_TICK)

    def with_ticks(self, stream_df: DataFrame, time_column: str) -> DataFrame:
        """Union the stream with one row per tick, with only ``is_tick`` and ``time_column`` set."""
        self._folder.make()
        ticks_df = self._folder.spark.readStream.text(self._folder.path).select(
            F.timestamp_micros(F.col("value").cast("bigint")).alias(time_column),
            F.lit(True).alias("is_tick"),
        )
        events_df = stream_df.withColumn("is_tick", F.lit(False))
        return events_df.unionByName(ticks_df, allowMissingColumns=True)

    def watermarked(
        self, stream_df: DataFrame, event_time: Column, delay: timedelta
    ) -> DataFrame:
        """Add ``STREAM_TIME_COLUMN`` with a watermark that both events and ticks advance."""
        combined_df = self.with_ticks(
            stream_df.withColumn(STREAM_TIME_COLUMN, event_time), STREAM_TIME_COLUMN
        )
        shifted_df = combined_df.withColumn(
            STREAM_TIME_COLUMN, to_stream_time(STREAM_TIME_COLUMN)
        )
        # Referencing the time column stops Spark from pushing the tick filter below the watermark.
        is_event = ~F.col("is_tick") | F.col(STREAM_TIME_COLUMN).isNull()
        return (
            shifted_df.withWatermark(STREAM_TIME_COLUMN, to_interval_string(delay))
            .filter(is_event)
            .drop("is_tick")
        )
