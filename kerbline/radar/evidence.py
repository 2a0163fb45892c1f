"""Evidence for a fine: the photo, the recognised licence plate and the archive URL."""

import uuid
from dataclasses import dataclass
from datetime import timedelta
from urllib.parse import unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from kerbline.functions.clock import HOUR
from kerbline.functions.plates import PLATE_PATTERN
from kerbline.operators.inference import DEFAULT_BATCH_SIZE, ModelLoader
from kerbline.plans.scratch import materialise
from kerbline.radar.passes import FINED, NON_FINED, PASS_KEY, split_outcomes
from kerbline.radar.photos import attach_photos, read_photos_for_passes
from kerbline.radar.verdicts import (
    PASS_ENVELOPE_SCHEMA,
    VERDICT_FORMAT,
    build_pass_messages,
)
from kerbline.sinks.files import append_files
from kerbline.sinks.topics import publish
from kerbline.sources.messages import decode
from kerbline.storage import Folder
from kerbline.vision.recognition import recognise_plates

ARCHIVE_SCHEMA = (
    "radar_id string, vehicle_id string, pass_start timestamp, photo_id bigint, "
    "image_url string, archive_url string, image_bytes binary"
)


@dataclass(frozen=True)
class PlateSource:
    """Configuration for locating ticket photos and running plate recognition on them.

    Attributes:
        photos: The Parquet directory that photos are uploaded to.
        upload_wait: Maximum delay between the end of a pass and the upload of its photo. None
            accepts any delay, which suits a photo store that is already complete.
        image_folder: The directory of image files, if ``photos`` holds only their metadata.
    """

    photos: str
    load_model: ModelLoader
    pattern: str = PLATE_PATTERN
    batch_size: int = DEFAULT_BATCH_SIZE
    upload_wait: timedelta | None = 6 * HOUR
    image_folder: str | None = None


def with_evidence(
    verdicts: DataFrame, plate_source: PlateSource, keep_bytes: bool = False
) -> DataFrame:
    """Add ``photo_id``, ``image_url`` and ``license_plate`` to cached or stored verdicts.

    Photo lookup and model inference run only for tickets; the other verdicts get nulls.
    """

    def run_plate_recognition(images: DataFrame) -> DataFrame:
        recognised = recognise_plates(
            images,
            plate_source.load_model,
            plate_source.pattern,
            plate_source.batch_size,
        )
        return recognised if keep_bytes else recognised.drop("image_bytes")

    by_outcome = split_outcomes(verdicts)
    photos = read_photos_for_passes(by_outcome[FINED], plate_source.photos)
    tickets = attach_photos(
        by_outcome[FINED],
        photos,
        plate_source.upload_wait,
        run_plate_recognition,
        plate_source.image_folder,
    )
    return tickets.unionByName(by_outcome[NON_FINED], allowMissingColumns=True)


def notify_fines(
    tickets: DataFrame,
    plate_source: PlateSource,
    archive_path: str,
    topic: str,
    commit_id: str,
) -> None:
    """Archive the tickets' photos, then publish each fine with its plate and ``archive_url``."""
    fines = _with_archive_urls(
        with_evidence(tickets, plate_source, keep_bytes=True), archive_path
    )
    _write_archive(fines, archive_path, commit_id)
    publish(
        build_pass_messages(fines, commit_id, "photo_id", "archive_url"),
        topic,
        commit_id,
    )


def archive_evidence(
    verdicts: DataFrame, photos: DataFrame, archive_path: str, notification_topic: str
) -> None:
    """Archive the photo of each stored ticket, then publish the fine with its ``archive_url``.

    The fine includes ``license_plate`` if the verdicts have that column. The job is idempotent:
    passes that are already archived or published are skipped, so a rerun, or a run over
    overlapping input, only adds what is missing.
    """
    spark = verdicts.sparkSession
    join_keys = list(PASS_KEY)
    for path in (archive_path, notification_topic):
        Folder(spark, path).make()
    if "license_plate" not in verdicts.columns:
        verdicts = verdicts.withColumn("license_plate", F.lit(None).cast("string"))
    tickets = verdicts.filter("is_ticketed").drop("photo_id", "image_url")
    fines = _with_archive_urls(attach_photos(tickets, photos), archive_path).dropna(
        subset="archive_url"
    )
    _write_archive(
        fines.join(read_archive(spark, archive_path), join_keys, "left_anti"),
        archive_path,
    )

    published = decode(
        spark.read.schema(PASS_ENVELOPE_SCHEMA).parquet(notification_topic),
        VERDICT_FORMAT,
    )
    unpublished = fines.join(
        published.select("pass_start", "record.*"), join_keys, "left_anti"
    )
    publish(
        build_pass_messages(unpublished, uuid.uuid4().hex, "archive_url"),
        notification_topic,
    )


def _with_archive_urls(tickets: DataFrame, archive_path: str) -> DataFrame:
    """Add ``archive_url``, as ``<archive>#<radar>/<id>``, to tickets that have image bytes.

    The archive stores photos in Parquet files partitioned by radar, so the URL identifies a row.
    """
    archive_root = F.lit(Folder(tickets.sparkSession, archive_path).path)
    archive_url = F.format_string(
        "%s#%s/%d", archive_root, F.url_encode("radar_id"), "photo_id"
    )
    has_bytes = F.length("image_bytes") > 0
    return materialise(
        tickets.withColumn("archive_url", F.when(has_bytes, archive_url))
    )


def _write_archive(
    fines: DataFrame, archive_path: str, commit_id: str | None = None
) -> None:
    archive_rows = fines.dropna(subset="archive_url").select(
        DataType.fromDDL(ARCHIVE_SCHEMA).names
    )
    append_files(archive_rows, archive_path, commit_id, partition_by=["radar_id"])


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    # Spark reads an empty-string partition value back as null, so restore the empty radar id.
    return (
        spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path).fillna("", ["radar_id"])
    )


def fetch_photo(spark: SparkSession, archive_url: str) -> bytes:
    """Return the image bytes stored at a fine's ``archive_url``."""
    archive_path, _, fragment = archive_url.rpartition("#")
    radar_id, _, photo_id = fragment.partition("/")
    predicate = (F.col("radar_id") == unquote_plus(radar_id)) & (
        F.col("photo_id") == int(photo_id)
    )
    row = (
        read_archive(spark, archive_path)
        .filter(predicate)
        .select("image_bytes")
        .first()
    )
    if row is None:
        raise FileNotFoundError(archive_url)
    return bytes(row.image_bytes)
