"""Match tickets to their photos in the photo store."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import MINUTE, shift_timestamp, utc_date
from kerbline.operators.joins import join_points_to_intervals
from kerbline.plans.scratch import materialise
from kerbline.radar.passes import RADAR_VEHICLE_KEY
from kerbline.radar.photo_files import filter_images_by_id, read_image_files
from kerbline.sinks.files import append_files
from kerbline.sources.dataset import SCHEMAS

_STORE_SCHEMA = f"{SCHEMAS['vehicle_photos']}, capture_date date"

# Most passes fit in one range-join bucket, and a bucket holds only a few passes per vehicle.
_JOIN_BUCKET_SIZE = 2 * MINUTE


def join_passes_to_photos(
    passes: DataFrame, photos: DataFrame, how: str, condition: Column | None = None
) -> DataFrame:
    """Range-join passes to the metadata (no image bytes) of the photos captured during them."""
    photo_metadata = photos.select(
        *RADAR_VEHICLE_KEY, "photo_id", "captured_at", "uploaded_at", "image_url"
    )
    bounds = ("pass_start", "pass_end")
    return join_points_to_intervals(
        passes,
        photo_metadata,
        RADAR_VEHICLE_KEY,
        bounds,
        "captured_at",
        _JOIN_BUCKET_SIZE,
        how,
        condition,
    )


def attach_photos(
    tickets: DataFrame,
    photos: DataFrame,
    upload_wait: timedelta | None = None,
    examine: Callable[[DataFrame], DataFrame] = lambda images: images,
    image_folder: str | None = None,
) -> DataFrame:
    """Add ``photo_id``, ``image_url`` and ``image_bytes`` of the first photo of each ticket's pass.

    Returns exactly one row per ticket; the three columns are null if it has no photo. Photos
    uploaded more than ``upload_wait`` after the end of the pass are ignored, if it is set. The
    bytes come from ``photos``, or from the files in ``image_folder``, which may contain duplicates.

    Photos are selected using metadata only. ``examine`` is applied only to the selected images, in
    the tasks that read them, and only the columns that it returns are joined to the tickets.
    """
    uploaded_on_time = None
    if upload_wait is not None:
        uploaded_on_time = F.col("uploaded_at") <= shift_timestamp(
            "pass_end", upload_wait
        )
    has_photo = F.col("photo_id").isNotNull()
    candidate = F.when(has_photo, F.struct("captured_at", "photo_id", "image_url"))
    ticket_photos = materialise(
        join_passes_to_photos(tickets, photos, "left", uploaded_on_time)
        .groupBy(tickets.columns)
        .agg(F.min(candidate).alias("photo"))
        .select(*tickets.columns, "photo.photo_id", "photo.image_url")
    )
    matched = ticket_photos.filter(has_photo)
    if image_folder is None:
        processed_images = examine(
            filter_images_by_id(matched, photos.select("photo_id", "image_bytes"))
        )
    else:
        files = read_image_files(tickets.sparkSession, image_folder, matched)
        processed_images = examine(
            files.select("photo_id", "image_bytes")
        ).dropDuplicates(["photo_id"])
    unmatched = ticket_photos.filter(~has_photo)
    return matched.join(processed_images, "photo_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def store_photos(
    photos: DataFrame, store_path: str, commit_id: str | None = None
) -> None:
    """Append photos to a store partitioned by ``capture_date``."""
    photos_with_date = photos.withColumn("capture_date", utc_date("captured_at"))
    append_files(photos_with_date, store_path, commit_id, partition_by=["capture_date"])


def read_photos_for_passes(passes: DataFrame, store_path: str) -> DataFrame:
    """Read only the photos within the time range and camera range of a micro-batch's passes.

    The filters allow data skipping on file statistics, and partition pruning if the store is
    partitioned by ``capture_date``.
    """
    time_aggs = F.unix_micros(F.min("pass_start")), F.unix_micros(F.max("pass_end"))
    *time_bounds, min_radar_id, max_radar_id = passes.agg(
        *time_aggs, F.min("radar_id"), F.max("radar_id")
    ).first()
    start, end = (
        F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in time_bounds
    )
    radar_id = F.col("radar_id")
    capture_date = F.col("capture_date")
    return (
        passes.sparkSession.read.schema(_STORE_SCHEMA)
        .parquet(store_path)
        .filter(
            radar_id == min_radar_id
            if min_radar_id == max_radar_id
            else radar_id.between(min_radar_id, max_radar_id)
        )
        .filter(
            capture_date.isNull() | capture_date.between(utc_date(start), utc_date(end))
        )
        .filter(F.col("captured_at").between(start, end))
    )
