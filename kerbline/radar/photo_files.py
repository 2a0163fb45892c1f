"""Read photos stored as image files named by photo id, such as ``2025/03/10/4711.pbm``."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.plates import PLATE_PATTERN, extract_plate
from kerbline.operators.grouping import latest_per_key
from kerbline.operators.inference import ModelLoader
from kerbline.plans.scratch import materialise
from kerbline.plans.sizing import broadcast_if_small
from kerbline.session import scoped_settings
from kerbline.sinks.tables import Table, TableLayout
from kerbline.sources.files import list_files, is_arrow_accessible, read_files
from kerbline.storage import Folder
from kerbline.vision.recognition import detect_texts

log = logging.getLogger(__name__)

PHOTO_FILES_TABLE = TableLayout(
    "photo_id bigint, radar_id string, status string, file_url string, byte_count bigint, "
    "sha256 string, license_plate string"
)

_BROADCAST_ID_BYTES = 32

# With the default open cost of 4 MB per file, each task would load the model for only 32 images.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "64k"}


def read_image_files(
    spark: SparkSession, image_folder: str, photo_ids: DataFrame
) -> DataFrame:
    """Return ``photo_id``, ``file_url`` and ``image_bytes`` of non-empty files in ``photo_ids``.

    The executors list the directory recursively and open only the matching files. Glob patterns
    and file systems that Arrow cannot open fall back to Spark's reader, which holds the whole file
    listing on the driver.
    """
    root = Folder(spark, image_folder)
    if not is_arrow_accessible(root):
        log.warning(
            "Arrow finds no folder at %s, so Spark lists it in memory", root.path
        )
        return _read_with_spark(spark, image_folder, photo_ids)
    file_listing = (
        list_files(root)
        .filter(F.col("length") > 0)
        .withColumn("photo_id", _parse_photo_id("name"))
    )
    return _to_image_rows(
        read_files(root, filter_images_by_id(photo_ids, file_listing))
    )


def filter_images_by_id(photo_ids: DataFrame, images: DataFrame) -> DataFrame:
    """Semi-join ``images`` to the materialised ``photo_ids`` DataFrame on ``photo_id``.

    The ids are broadcast if they are small enough, which avoids shuffling the images.
    """
    ids = broadcast_if_small(photo_ids.select("photo_id"), _BROADCAST_ID_BYTES)
    return images.join(ids, "photo_id", "left_semi")


def load_photo_files(
    image_folder: str,
    photos: DataFrame,
    load_model: ModelLoader,
    table_name: str,
    pattern: str = PLATE_PATTERN,
) -> None:
    """Append the photos not yet in an existing ``PHOTO_FILES_TABLE``, reading only their files.

    The ``status`` is ``missing`` if a file is absent or empty, ``unreadable`` if the model cannot
    read it, and otherwise ``read``.
    """
    table = Table(photos.sparkSession, table_name, PHOTO_FILES_TABLE)
    distinct_photos = photos.select("photo_id", "radar_id").distinct()
    new_photos = materialise(
        distinct_photos.join(table.read(), "photo_id", "left_anti")
    )
    files = read_image_files(photos.sparkSession, image_folder, new_photos)
    file_metadata = detect_texts(files, load_model).select(
        "photo_id",
        F.when(F.col("texts").isNull(), "unreadable").otherwise("read").alias("status"),
        "file_url",
        F.length("image_bytes").cast("bigint").alias("byte_count"),
        F.sha2("image_bytes", 256).alias("sha256"),
        extract_plate("texts", pattern).alias("license_plate"),
    )
    deduplicated = latest_per_key(file_metadata, ["photo_id"], ["file_url"])
    with scoped_settings(photos.sparkSession, _SMALL_FILES_CONF):
        table.append(
            new_photos.join(deduplicated, "photo_id", "left").fillna(
                "missing", ["status"]
            )
        )


def _read_with_spark(
    spark: SparkSession, image_folder: str, photo_ids: DataFrame
) -> DataFrame:
    """Read images with ``binaryFile``, skipping files outside the id range of ``photo_ids``."""
    min_id, max_id = photo_ids.agg(F.min("photo_id"), F.max("photo_id")).first()
    in_range = _parse_photo_id("_metadata.file_name").between(min_id, max_id)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(image_folder)
    )
    return filter_images_by_id(
        photo_ids, _to_image_rows(files.filter(in_range & (F.col("length") > 0)))
    )


def _to_image_rows(files: DataFrame) -> DataFrame:
    images = files.select(_parse_photo_id("path"), "path", "content")
    return images.toDF("photo_id", "file_url", "image_bytes")


def _parse_photo_id(path_col: str) -> Column:
    return F.substring_index(F.substring_index(path_col, "/", -1), ".", 1).try_cast(
        "bigint"
    )
