"""Run the radar jobs on a data directory, writing to scratch space and returning their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.rows import union_all
from kerbline.plans.scratch import create_scratch_dir
from kerbline.radar import evidence, jobs, repair
from kerbline.radar.low_latency import run_low_latency_radar
from kerbline.radar.passes import PASS_KEY, compute_verdicts, split_outcomes
from kerbline.radar.photos import attach_photos
from kerbline.radar.readings import (
    TELEMETRY_FORMAT,
    load_readings,
    parse_readings,
    with_lat_lon,
)
from kerbline.radar.verdicts import (
    PASS_ENVELOPE_SCHEMA,
    ROUTED_ENVELOPE_SCHEMA,
    VERDICT_FORMAT,
    publish_stored_verdicts,
)
from kerbline.sinks.tables import scratch_table
from kerbline.sources.dataset import read_table, table_path
from kerbline.sources.messages import MessageFormat, decode
from kerbline.streaming.job import StreamJob
from kerbline.streaming.settings import build_replay_settings
from kerbline.vision.glyphs import build_glyph_model_loader
from kerbline.vision.recognition import recognise_plates


def speed_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published verdict for every pass, with photo and licence plate on tickets."""
    return _run_and_read_verdicts(jobs.run_speed_radar, spark, data_dir)


def speed_radar_low_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdicts published when the radar does not wait for late readings."""
    return _run_and_read_verdicts(run_low_latency_radar, spark, data_dir)


def fine_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published fine with its plate, archive URL and the archived photo's SHA-256."""
    topic = create_scratch_dir(spark, "topic")
    archive_path = create_scratch_dir(spark, "archive")
    plate_source = _build_plate_source(spark, data_dir)
    settings = build_replay_settings(spark, quarantine=True)
    jobs.run_fine_notifications(
        spark,
        _get_telemetry_path(data_dir),
        topic,
        plate_source,
        archive_path,
        settings,
    )
    fine_format = MessageFormat.from_ddl(
        "radar_id string, vehicle_id string, avg_speed double, photo_id bigint, "
        "license_plate string, archive_url string"
    )
    fines = decode(spark.read.schema(PASS_ENVELOPE_SCHEMA).parquet(topic), fine_format)
    digest = F.sha2("image_bytes", 256).alias("sha256")
    photo_digests = evidence.read_archive(spark, archive_path).select(
        "archive_url", digest
    )
    return (
        fines.select("pass_start", "record.*")
        .join(photo_digests, "archive_url", "left")
        .select(
            *PASS_KEY, "avg_speed", "photo_id", "license_plate", "archive_url", "sha256"
        )
    )


def radar_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse table, including history, after the radar has appended its verdicts."""
    table = scratch_table(spark, "verdicts", jobs.WAREHOUSE_TABLE)
    history = read_table(spark, data_dir, "verdict_history").dropDuplicates(
        ["verdict_id"]
    )
    table.append(with_lat_lon(history, "coordinates"))
    settings = build_replay_settings(spark, quarantine=True)
    plate_source = _build_plate_source(spark, data_dir)
    jobs.run_radar_to_warehouse(
        spark, _get_telemetry_path(data_dir), table.name, plate_source, settings
    )
    return table.read()


def decode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, deduplicated readings ingested from the telemetry stream."""
    table = scratch_table(spark, "readings", jobs.READINGS_TABLE)
    settings = build_replay_settings(spark, quarantine=True)
    jobs.run_decode_telemetry(
        spark, _get_telemetry_path(data_dir), table.name, settings
    )
    return table.read()


def quarantine_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid telemetry message with the first validation rule that it fails."""
    settings = build_replay_settings(spark, quarantine=True)
    jobs.run_quarantine(spark, _get_telemetry_path(data_dir), settings)
    quarantined = spark.read.schema(
        f"{TELEMETRY_FORMAT.envelope}, reason string"
    ).parquet(settings.quarantine)
    payload_size = F.coalesce(F.length("payload"), F.lit(0)).cast("bigint")
    return quarantined.select(
        "message_id", "radar_id", "reason", payload_size.alias("payload_bytes")
    )


def repair_quarantined_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined message and, if it was repaired, its reading and matching pass."""
    settings = build_replay_settings(spark, quarantine=True)
    replay_topic = create_scratch_dir(spark, "topic")
    jobs.run_quarantine(spark, _get_telemetry_path(data_dir), settings)
    repair.replay_repaired_messages(spark, settings.quarantine, replay_topic)
    read_messages = spark.read.schema(TELEMETRY_FORMAT.envelope).parquet
    repaired = repair.match_repaired_readings_to_passes(
        load_readings(spark, data_dir), parse_readings(read_messages(replay_topic))
    )
    join_keys = ["message_id", "radar_id", "event_time"]
    repair_cols = [
        "repaired",
        "vehicle_id",
        "speed",
        "lat",
        "lon",
        "pass_start",
        "avg_speed",
    ]
    repair_results = read_messages(settings.quarantine).join(
        repaired, join_keys, "left"
    )
    return repair_results.select(*join_keys, *repair_cols).fillna(False, "repaired")


def vehicle_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pass in the telemetry stream with its speeds in order."""
    table = scratch_table(spark, "passes", jobs.PASSES_TABLE)
    jobs.run_vehicle_passes(
        spark, _get_telemetry_path(data_dir), table.name, build_replay_settings(spark)
    )
    return table.read()


def count_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final counts of fined and non-fined passes."""
    counters = scratch_table(spark, "counters", jobs.COUNTERS_TABLE)
    output_path = create_scratch_dir(spark, "outcomes")
    settings = build_replay_settings(spark)
    jobs.run_outcome_routing(
        spark, _get_telemetry_path(data_dir), output_path, counters.name, settings
    )
    return jobs.get_outcome_totals(counters.read())


def attach_vehicle_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket with the first photo of its pass that was uploaded on time."""
    table = scratch_table(spark, "ticket_photos", jobs.TICKET_PHOTOS_TABLE)
    photos_path = table_path(data_dir, "vehicle_photos")
    settings = build_replay_settings(spark)
    jobs.run_photo_matching(
        spark, _get_telemetry_path(data_dir), photos_path, table.name, settings
    )
    byte_count = F.length("image_bytes").cast("bigint")
    return table.read().withColumn("byte_count", byte_count).drop("image_bytes")


def archive_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL, size and SHA-256 of each ticket's photo in the evidence archive."""
    archive_path = create_scratch_dir(spark, "archive")
    notification_topic = create_scratch_dir(spark, "notifications")
    verdicts = compute_verdicts(load_readings(spark, data_dir))
    photos = read_table(spark, data_dir, "vehicle_photos")
    evidence.archive_evidence(verdicts, photos, archive_path, notification_topic)
    return evidence.read_archive(spark, archive_path).select(
        *PASS_KEY,
        "photo_id",
        "image_url",
        F.length("image_bytes").cast("bigint").alias("byte_count"),
        F.sha2("image_bytes", 256).alias("sha256"),
        "archive_url",
    )


def publish_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse's verdicts to a topic and return the messages read back from it."""
    topic = create_scratch_dir(spark, "topic")
    publish_stored_verdicts(
        read_table(spark, data_dir, "verdict_history"), topic, "history"
    )
    fields = ["radar_id", "vehicle_id", "avg_speed", "license_plate", "image_url"]
    return decode(
        spark.read.schema(ROUTED_ENVELOPE_SCHEMA).parquet(topic), VERDICT_FORMAT
    ).select(
        F.col("message_id").alias("verdict_id"),
        "event_time",
        "route",
        F.col("payload").cast("string").alias("message"),
        *(f"record.{name}" for name in fields),
    )


def external_model_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with plates recognised by a caller-supplied model, here the dataset's own."""
    tickets = compute_verdicts(load_readings(spark, data_dir)).filter("is_ticketed")
    load_model = _build_plate_source(spark, data_dir).load_model
    tickets_with_plates = attach_photos(
        tickets.select(*PASS_KEY, "pass_end", "avg_speed"),
        read_table(spark, data_dir, "vehicle_photos"),
        examine=lambda images: recognise_plates(images, load_model).drop("image_bytes"),
    )
    return tickets_with_plates.select(
        *PASS_KEY, "avg_speed", "photo_id", "image_url", "license_plate"
    )


def classify_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for every pass in stored telemetry, without evidence."""
    verdicts = compute_verdicts(load_readings(spark, data_dir))
    return verdicts.select(*PASS_KEY, "avg_speed", "lat", "lon", "is_ticketed")


def split_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fined and non-fined passes, each tagged with its outcome."""
    by_outcome = split_outcomes(compute_verdicts(load_readings(spark, data_dir)))
    tagged_dfs = (
        df.withColumn("outcome", F.lit(name)) for name, df in by_outcome.items()
    )
    return union_all(*tagged_dfs).select("outcome", *PASS_KEY, "avg_speed")


def _get_telemetry_path(data_dir: str) -> str:
    return table_path(data_dir, "telemetry_messages")


def _build_plate_source(spark: SparkSession, data_dir: str) -> evidence.PlateSource:
    load_model = build_glyph_model_loader(read_table(spark, data_dir, "glyph_model"))
    return evidence.PlateSource(
        table_path(data_dir, "vehicle_photos"), load_model, upload_wait=None
    )


def _run_and_read_verdicts(
    run_job: Callable[..., StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    topic = create_scratch_dir(spark, "topic")
    settings = build_replay_settings(spark, quarantine=True)
    run_job(
        spark,
        _get_telemetry_path(data_dir),
        topic,
        _build_plate_source(spark, data_dir),
        settings,
    )
    published = decode(
        spark.read.schema(PASS_ENVELOPE_SCHEMA).parquet(topic), VERDICT_FORMAT
    )
    verdicts = with_lat_lon(
        published.select("pass_start", "pass_end", "record.*"), "coordinates"
    )
    return verdicts.select(
        *PASS_KEY,
        "pass_end",
        "avg_speed",
        "lat",
        "lon",
        F.col("is_Ticketed").alias("is_ticketed"),
        "license_plate",
        "image_url",
    )
