"""Streaming jobs that transform telemetry into readings, passes and verdicts.

Each job resumes from its checkpoint with exactly-once semantics. Multiple jobs, for instance one
per camera, may write to the same sink.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import MILLISECOND, MINUTE
from kerbline.radar.evidence import PlateSource, notify_fines, with_evidence
from kerbline.radar.passes import (
    FINED,
    NON_FINED,
    Rules,
    count_outcomes,
    compute_verdicts,
    outcome,
    find_passes_with_speeds,
    split_outcomes,
)
from kerbline.radar.photos import attach_photos, read_photos_for_passes, store_photos
from kerbline.radar.readings import TELEMETRY_FORMAT, stream_readings, with_lat_lon
from kerbline.radar.verdicts import build_pass_messages
from kerbline.sinks.files import append_files
from kerbline.sinks.tables import Table, TableLayout
from kerbline.sinks.topics import publish
from kerbline.sources.dataset import SCHEMAS
from kerbline.sources.literals import create_literal_df
from kerbline.storage import Folder
from kerbline.streaming.job import StreamJob
from kerbline.streaming.outputs import MicroBatch
from kerbline.streaming.settings import StreamSettings

READINGS_TABLE = TableLayout(
    "message_id bigint, radar_id string, event_time timestamp, vehicle_id string, "
    "speed double, lat double, lon double"
)
PASSES_TABLE = TableLayout(
    "radar_id string, vehicle_id string, pass_start timestamp, pass_end timestamp, "
    "readings bigint, speeds array<double>, avg_speed double, lat double, lon double"
)
WAREHOUSE_TABLE = TableLayout(
    "verdict_id bigint, radar_id string, vehicle_id string, event_time timestamp, "
    "avg_speed double, lat double, lon double, is_ticketed boolean, "
    "license_plate string, image_url string",
    partition_by="radar_id",
)
TICKET_PHOTOS_TABLE = TableLayout(
    "radar_id string, vehicle_id string, pass_start timestamp, avg_speed double, "
    "photo_id bigint, image_url string, image_bytes binary"
)
COUNTERS_TABLE = TableLayout("outcome string, passes bigint")

UPLOAD_WAIT = 10 * MINUTE

# Watermark granularity. Added to the upload wait because the upload deadline is inclusive.
_WATERMARK_STEP = MILLISECOND


def run_speed_radar(
    spark: SparkSession,
    telemetry: str,
    output_topic: str,
    plates: PlateSource,
    settings: StreamSettings,
    radar_id: str | None = None,
    rules: Rules = Rules(),
) -> StreamJob:
    """Publish a verdict for every pass of one or all cameras, with photo and plate on tickets.

    Verdicts are buffered in checkpointed state until the photo stream has advanced ``upload_wait``
    past them. The counts of fined and non-fined vehicles are reported in the query progress as
    ``outcomes``.
    """

    def publish_batch(batch: MicroBatch) -> None:
        messages = build_pass_messages(
            with_evidence(batch.rows, plates), batch.commit_id
        )
        publish(messages, output_topic, batch.commit_id)

    job = StreamJob(spark, "speed-radar", settings)
    return job.run(
        _build_photo_aligned_verdicts(job, telemetry, plates, radar_id, rules),
        publish_batch,
    )


def run_fine_notifications(
    spark: SparkSession,
    telemetry: str,
    output_topic: str,
    plates: PlateSource,
    archive: str,
    settings: StreamSettings,
    radar_id: str | None = None,
    rules: Rules = Rules(),
) -> StreamJob:
    """Publish each fine exactly once, with its plate and the URL of its archived photo."""

    def publish_batch(batch: MicroBatch) -> None:
        notify_fines(batch.rows, plates, archive, output_topic, batch.commit_id)

    job = StreamJob(spark, "fine-notifications", settings)
    verdicts = _build_photo_aligned_verdicts(job, telemetry, plates, radar_id, rules)
    return job.run(verdicts.filter("is_ticketed"), publish_batch)


def run_radar_to_warehouse(
    spark: SparkSession,
    telemetry: str,
    table_name: str,
    plates: PlateSource,
    settings: StreamSettings,
    radar_id: str | None = None,
    rules: Rules = Rules(),
) -> StreamJob:
    """Append the speed radar's verdicts to an existing ``WAREHOUSE_TABLE`` for analysts."""
    table = Table(spark, table_name, WAREHOUSE_TABLE)

    def write_batch(batch: MicroBatch) -> None:
        verdicts = with_evidence(batch.rows, plates).withColumn(
            "verdict_id", F.lit(None).cast("long")
        )
        table.append(verdicts.select(table.schema.names), batch.commit_id)

    job = StreamJob(spark, "radar-to-warehouse", settings)
    return job.run(
        _build_photo_aligned_verdicts(job, telemetry, plates, radar_id, rules),
        write_batch,
    )


def run_decode_telemetry(
    spark: SparkSession, telemetry: str, table_name: str, settings: StreamSettings
) -> StreamJob:
    """Append deduplicated readings to an existing ``READINGS_TABLE``.

    Downstream jobs can read this table instead of parsing the JSON again.
    """
    table = Table(spark, table_name, READINGS_TABLE)

    def write_batch(batch: MicroBatch) -> None:
        readings = with_lat_lon(batch.rows, "location")
        table.append(readings.select(table.schema.names), batch.commit_id)

    return StreamJob(spark, "decode-telemetry", settings).ingest(
        telemetry, TELEMETRY_FORMAT, write_batch
    )


def run_quarantine(
    spark: SparkSession, telemetry: str, settings: StreamSettings
) -> StreamJob:
    """Write every invalid telemetry message to ``settings.quarantine`` for repair and replay."""
    if not settings.quarantine:
        raise ValueError("the settings name no quarantine folder")
    job = StreamJob(spark, "quarantine-telemetry", settings)
    return job.run(
        job.deliveries(telemetry, TELEMETRY_FORMAT, F.col("reason").isNotNull()),
        job.accepted,
    )


def run_vehicle_passes(
    spark: SparkSession,
    telemetry: str,
    table_name: str,
    settings: StreamSettings,
    gap: timedelta = Rules.gap,
) -> StreamJob:
    """Append each pass with all its speeds to an existing ``PASSES_TABLE`` once it has ended."""
    table = Table(spark, table_name, PASSES_TABLE)
    job = StreamJob(spark, "vehicle-passes", settings)
    passes = find_passes_with_speeds(stream_readings(job, telemetry), gap).select(
        table.schema.names
    )
    return job.run(passes, lambda batch: table.append(batch.rows, batch.commit_id))


def run_outcome_routing(
    spark: SparkSession,
    telemetry: str,
    output: str,
    counters_table: str,
    settings: StreamSettings,
    rules: Rules = Rules(),
) -> StreamJob:
    """Write verdicts to one subdirectory of ``output`` per outcome and count each outcome.

    Every micro-batch appends its counts to an existing ``COUNTERS_TABLE`` exactly once;
    ``get_outcome_totals`` aggregates that table at any time.
    """
    counters = Table(spark, counters_table, COUNTERS_TABLE)

    def route_batch(batch: MicroBatch) -> None:
        for name, verdicts in split_outcomes(batch.rows).items():
            append_files(verdicts, f"{output}/{name}", batch.commit_id)
        batch_counts = batch.rows.groupBy(outcome().alias("outcome")).agg(
            F.count("*").alias("passes")
        )
        counters.append(batch_counts, batch.commit_id)

    job = StreamJob(spark, "route-outcomes", settings)
    return job.run(
        count_outcomes(compute_verdicts(stream_readings(job, telemetry), rules)),
        route_batch,
    )


def get_outcome_totals(counters: DataFrame) -> DataFrame:
    """Return the total passes per outcome, with zero for an outcome that has not occurred."""
    zero_counts = [(FINED, 0), (NON_FINED, 0)]
    all_counts = counters.unionByName(
        create_literal_df(counters.sparkSession, zero_counts, COUNTERS_TABLE.schema)
    )
    return all_counts.groupBy("outcome").agg(F.sum("passes").alias("passes"))


def run_photo_matching(
    spark: SparkSession,
    telemetry: str,
    photo_uploads: str,
    table_name: str,
    settings: StreamSettings,
    rules: Rules = Rules(),
    upload_wait: timedelta = UPLOAD_WAIT,
) -> StreamJob:
    """Join the ticket stream to the photo stream and append to a ``TICKET_PHOTOS_TABLE``.

    Both streams feed one query, which uses the minimum of their watermarks. The photo watermark is
    delayed by ``upload_wait``, so a ticket stays in checkpointed state until every eligible photo
    has been received. Unlike a stream-stream interval join, this needs no upper bound on pass
    duration and keeps images out of the state store.
    """
    table = Table(spark, table_name, TICKET_PHOTOS_TABLE)
    photo_store = Folder(spark, settings.checkpoint).child("received-photos")
    photo_store.make()
    job = StreamJob(spark, "match-photos", settings)
    tickets = compute_verdicts(stream_readings(job, telemetry), rules).filter(
        "is_ticketed"
    )
    job.wait_for(
        photo_uploads,
        SCHEMAS["vehicle_photos"],
        "uploaded_at",
        upload_wait + _WATERMARK_STEP,
        keep=lambda uploads: store_photos(
            uploads.rows, photo_store.path, uploads.commit_id
        ),
    )

    def write_batch(batch: MicroBatch) -> None:
        matched = attach_photos(
            batch.rows,
            read_photos_for_passes(batch.rows, photo_store.path),
            upload_wait,
        )
        table.append(matched.select(table.schema.names), batch.commit_id)

    return job.run(tickets, write_batch)


def _build_photo_aligned_verdicts(
    job: StreamJob,
    telemetry: str,
    plates: PlateSource,
    radar_id: str | None,
    rules: Rules,
) -> DataFrame:
    """Build a verdict stream that waits for the photo stream's watermark.

    Only the capture times are read from the photo stream.
    """
    watermark_delay = (plates.upload_wait or timedelta()) + _WATERMARK_STEP
    job.wait_for(
        plates.photos,
        "captured_at timestamp, capture_date date",
        "captured_at",
        watermark_delay,
    )
    return count_outcomes(
        compute_verdicts(stream_readings(job, telemetry, radar_id), rules)
    )
