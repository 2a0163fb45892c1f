"""Shared streaming job logic: sources, event time, quarantine, restarts and shutdown."""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.clock import (
    STREAM_TIME_COLUMN,
    to_interval_string,
    shift_timestamp,
    to_stream_time,
)
from kerbline.functions.json import to_json_payload
from kerbline.plans.shaping import repartition_for_reuse
from kerbline.sinks.files import append_files
from kerbline.sources.messages import (
    ENVELOPE_SCHEMA,
    MessageFormat,
    decode,
    get_rejected_messages,
    get_valid_records,
)
from kerbline.sources.topics import compute_max_lateness, read_stream
from kerbline.storage import Folder
from kerbline.streaming.engine import engine_settings
from kerbline.streaming.event_clock import EventClock
from kerbline.streaming.outputs import (
    BatchHandler,
    MicroBatch,
    StreamOutput,
    build_batch_writer,
)
from kerbline.streaming.settings import RunMode, StreamSettings

log = logging.getLogger(__name__)

# Reasons a windowed job rejects an otherwise valid message.
LATE, CLOCK_AHEAD = "late", "clock_ahead"


class StreamJob:
    """Builds a job's streams and runs them as a single query configured by ``StreamSettings``."""

    def __init__(self, spark: SparkSession, name: str, settings: StreamSettings):
        self.spark = spark
        self.name = name
        self.settings = settings
        self.clock = EventClock(spark, settings.checkpoint)
        self.set_aside = Folder(
            spark, settings.quarantine or f"{settings.checkpoint}/set-aside"
        )
        self.query: StreamingQuery | None = None
        self._progress = Folder(spark, settings.checkpoint).child("results")
        self._side_outputs: list[StreamOutput] = []
        self._inputs: list[str] = []
        self._has_windows = False

    def source(self, path: str, schema: str) -> DataFrame:
        self._inputs.append(path)
        batch_limits = self.settings.files_per_batch, self.settings.bytes_per_batch
        return read_stream(self.spark, path, schema, *batch_limits)

    def records(
        self,
        path: str,
        message_format: MessageFormat,
        predicate: Column | None = None,
        time_column: str = "event_time",
    ) -> DataFrame:
        """Return a topic's valid records, deduplicated and watermarked on ``time_column``.

        Messages are parsed once and shuffled as typed fields. Those that are invalid, late or
        timestamped too far ahead are split off after that shuffle and quarantined with a reason.
        """
        settings = self.settings
        decoded_df = self._decoded(
            path, message_format, predicate, settings.max_clock_lead
        )
        trusted_time = F.when(
            ~_exceeds_max_clock_skew(settings.max_clock_lead), F.col(time_column)
        )
        watermarked_df = self._timed(
            decoded_df, trusted_time, self._lateness(path, time_column)
        )
        messages_df = repartition_for_reuse(
            self._salted(watermarked_df),
            ["message_id", STREAM_TIME_COLUMN, *self._salt],
        )
        if settings.quarantine or (settings.lateness, settings.max_clock_lead) != (
            None,
            None,
        ):
            self._side_outputs.append(
                StreamOutput(messages_df, self._keep_unused, self._is_unused)
            )
        valid_df = get_valid_records(messages_df, settings.strict)
        return self._without_copies(
            valid_df, lambda df, keys: df.dropDuplicates(keys), STREAM_TIME_COLUMN
        )

    def deliveries(
        self, path: str, message_format: MessageFormat, predicate: Column | None = None
    ) -> DataFrame:
        """Return a topic's decoded, deduplicated messages, including invalid and late ones.

        Deduplication state expires by processing time or, if lateness is measured from the input,
        as soon as no more duplicates can arrive.
        """
        messages_df = self._salted(self._decoded(path, message_format, predicate))
        if self.settings.lateness is None:
            seen_at = to_stream_time("event_time")
            state_ttl = self._lateness(path, "event_time")
        else:
            seen_at = F.current_timestamp()
            state_ttl = self.settings.redelivery_window
        watermarked_df = messages_df.withColumn("_seen", seen_at).withWatermark(
            "_seen", to_interval_string(state_ttl)
        )
        return self._without_copies(
            watermarked_df,
            lambda df, keys: df.dropDuplicatesWithinWatermark(keys),
            "event_time",
        ).drop("_seen")

    def accepted(self, batch: MicroBatch) -> MicroBatch:
        """Filter a batch of ``deliveries`` to its valid records.

        Invalid messages fail the batch in strict mode, or are quarantined if that is configured.
        """
        if self.settings.strict:
            get_valid_records(batch.rows, strict=True).count()
        elif self.settings.quarantine:
            rejected_df = get_rejected_messages(batch.rows).hint("rebalance")
            append_files(rejected_df, self.settings.quarantine, batch.commit_id)
        return replace(batch, rows=get_valid_records(batch.rows))

    def wait_for(
        self,
        path: str,
        schema: str,
        time_column: str,
        grace_period: timedelta,
        keep: BatchHandler | None = None,
    ) -> None:
        """Keep each window open until another stream's ``time_column`` is ``grace_period`` past it.

        If given, ``keep`` receives that stream's rows before the job's results are handled.
        """
        delay = self._lateness(path, time_column) + grace_period
        stream_df = self._timed(
            self.source(path, schema), F.col(time_column), delay
        ).drop(STREAM_TIME_COLUMN)
        noop_output = StreamOutput(
            stream_df, lambda batch: None, lambda row, batch_id: F.lit(False)
        )
        self._side_outputs.append(
            StreamOutput(stream_df, keep) if keep else noop_output
        )

    def ingest(
        self, path: str, message_format: MessageFormat, handler: BatchHandler
    ) -> "StreamJob":
        """Run a non-windowed job that passes a topic's valid records to ``handler`` on arrival."""
        messages_df = self.deliveries(path, message_format)
        return self.run(messages_df, lambda batch: handler(self.accepted(batch)))

    def run(self, results_df: DataFrame, handler: BatchHandler) -> "StreamJob":
        """Pass each micro-batch of ``results_df`` to ``handler``, which must be idempotent.

        Blocks until the job finishes, except in live mode.
        """
        mode = self.settings.mode
        output = StreamOutput(results_df, handler)
        if mode is not RunMode.DRAIN and self.clock.has_ended():
            raise RuntimeError(
                f"{self.name} was drained; start it with a new checkpoint"
            )
        self.set_aside.make()
        if mode is RunMode.LIVE:
            self._start(
                output,
                processingTime=to_interval_string(self.settings.trigger_interval),
            )
            return self
        # The final tick must be in the last micro-batch, so a multi-batch drain catches up first.
        if mode is RunMode.CATCH_UP or self._needs_several_batches():
            self._start(output, availableNow=True).wait()
        if mode is RunMode.DRAIN:
            self.clock.end()
            self._start(output, availableNow=True).wait()
        return self

    def wait(self) -> None:
        """Block until the job ends, and raise its error if it failed."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()

    def stop(self) -> None:
        self.query.stop()

    def _decoded(
        self,
        path: str,
        message_format: MessageFormat,
        predicate: Column | None,
        max_clock_lead: timedelta | None = None,
    ) -> DataFrame:
        """Read and decode a topic, keeping the raw payload only for rejected messages."""
        decoded_df = decode(self.source(path, message_format.envelope), message_format)
        reason = F.coalesce(
            "reason", F.when(_exceeds_max_clock_skew(max_clock_lead), CLOCK_AHEAD)
        )
        validated_df = (
            decoded_df if predicate is None else decoded_df.filter(predicate)
        ).withColumn("reason", reason)
        return validated_df.withColumn(
            "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
        )

    def _lateness(self, path: str, time_column: str) -> timedelta:
        allowed_lateness = self.settings.lateness
        return (
            compute_max_lateness(self.spark, path, time_column)
            if allowed_lateness is None
            else allowed_lateness
        )

    def _timed(
        self, stream_df: DataFrame, event_time: Column, delay: timedelta
    ) -> DataFrame:
        self._has_windows = True
        return self.clock.watermarked(stream_df, event_time, delay)

    @property
    def _salt(self) -> list[str]:
        return ["_salt"] if self.settings.redelivery_salts > 1 else []

    def _salted(self, messages_df: DataFrame) -> DataFrame:
        salt = F.spark_partition_id() % self.settings.redelivery_salts
        return messages_df.withColumns(dict.fromkeys(self._salt, salt))

    def _without_copies(
        self,
        messages_df: DataFrame,
        deduplicate: Callable[[DataFrame, list[str]], DataFrame],
        time_column: str,
    ) -> DataFrame:
        if self._salt:
            messages_df = deduplicate(
                messages_df, ["message_id", time_column, *self._salt]
            ).drop(*self._salt)
        return deduplicate(messages_df, ["message_id", time_column])

    def _is_unused(self, message: Column, batch_id: int) -> Column:
        reason = message["reason"]
        is_rejected = (
            reason.isNotNull() if self.settings.quarantine else reason == CLOCK_AHEAD
        )
        if batch_id == 0:
            return is_rejected
        # Spark drops rows at or before the watermark recorded for the previous batch.
        offset_metadata = json.loads(
            self._progress.read_text(f"offsets/{batch_id - 1}").splitlines()[1]
        )
        watermark = F.timestamp_millis(F.lit(offset_metadata["batchWatermarkMs"]))
        return is_rejected | reason.isNull() & (
            message[STREAM_TIME_COLUMN] <= watermark
        )

    def _keep_unused(self, batch: MicroBatch) -> None:
        """Quarantine rejected and late messages, skipping duplicates.

        Late messages no longer have their raw payload, so their fields are serialised as JSON.
        """
        is_late = F.col("reason").isNull()
        payload = F.when(is_late, to_json_payload("record.*")).otherwise(
            F.col("payload")
        )
        messages_df = batch.rows.select("*", payload.alias("_bytes")).withColumns(
            {"payload": F.col("_bytes"), "reason": F.coalesce("reason", F.lit(LATE))}
        )
        messages_df = messages_df.drop(
            "_bytes", "record", STREAM_TIME_COLUMN, *self._salt
        )
        stats_df = messages_df.groupBy("reason").agg(
            F.count("*"), F.min(F.unix_micros("arrival_time"))
        )
        reasons, counts, min_arrivals = zip(*stats_df.collect())
        log.warning(
            "%s set deliveries aside: %s", self.name, dict(zip(reasons, counts))
        )
        quarantined_df = self.spark.read.schema(ENVELOPE_SCHEMA).parquet(
            self.set_aside.path
        )
        recent_df = quarantined_df.filter(
            F.col("arrival_time") >= F.timestamp_micros(F.lit(min(min_arrivals)))
        )
        new_df = messages_df.distinct().join(
            recent_df, ["message_id", "event_time"], "left_anti"
        )
        append_files(new_df, self.set_aside.path, batch.commit_id)

    def _needs_several_batches(self) -> bool:
        max_bytes = self.settings.bytes_per_batch
        exceeds_limit = max_bytes and any(
            Folder(self.spark, path).size() > max_bytes for path in self._inputs
        )
        return bool(exceeds_limit or self.settings.files_per_batch)

    def _start(self, main_output: StreamOutput, **trigger_options) -> "StreamJob":
        with engine_settings(self.spark, self.settings, self._has_windows):
            self.query = (
                build_batch_writer(main_output, self._side_outputs)
                .queryName(f"{self.name}-{uuid.uuid4().hex[:8]}")
                .option("checkpointLocation", self._progress.path)
                .trigger(**trigger_options)
                .start()
            )
        return self


def _exceeds_max_clock_skew(max_clock_lead: timedelta | None) -> Column:
    if max_clock_lead is None:
        return F.lit(False)
    return F.col("event_time") > shift_timestamp("arrival_time", max_clock_lead)
