"""Reconcile photos with tickets and detect duplicate photos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import join_null_safe
from kerbline.plans.scratch import materialise
from kerbline.radar.passes import PASS_KEY, RADAR_VEHICLE_KEY
from kerbline.radar.photos import join_passes_to_photos


def reconcile_evidence(verdicts: DataFrame, photos: DataFrame) -> DataFrame:
    """Find tickets without a photo, and photos that match an unticketed pass or no pass."""
    passes = verdicts.select(*PASS_KEY, "pass_end", "is_ticketed")
    is_ticketed = F.coalesce("is_ticketed", F.lit(False))
    finding = (
        F.when(is_ticketed, "ticket_without_photo")
        .when(F.col("pass_start").isNull(), "photo_without_pass")
        .otherwise("photo_without_ticket")
    )
    found_at = F.when(is_ticketed, F.col("pass_start")).otherwise(F.col("captured_at"))
    # Each ticket's rows form one group, which is reported only if it has no photo. Each photo
    # without a ticket forms its own group and is always reported.
    return (
        join_passes_to_photos(passes, photos, "full")
        .filter(is_ticketed | F.col("photo_id").isNotNull())
        .groupBy(
            finding.alias("finding"),
            *RADAR_VEHICLE_KEY,
            found_at.alias("found_at"),
            F.when(~is_ticketed, F.col("photo_id")).alias("stray_photo"),
        )
        .agg(F.bool_or(is_ticketed & F.col("photo_id").isNotNull()).alias("in_order"))
        .filter(~F.col("in_order"))
        .drop("in_order")
        .withColumnRenamed("stray_photo", "photo_id")
    )


def find_duplicate_photos(photos: DataFrame) -> DataFrame:
    """Return all byte-identical photos, with the earliest photo id and size of each group.

    Images are read once and compared by SHA-256 digest, so the image bytes are never shuffled.
    """
    digest = F.unhex(F.sha2("image_bytes", 256)).alias("digest")
    photo_digests = materialise(
        photos.filter(F.length("image_bytes") > 0).select(
            digest, "photo_id", "vehicle_id", "captured_at"
        )
    )
    digest_stats = photo_digests.groupBy("digest").agg(
        F.min(F.struct("captured_at", "photo_id"))["photo_id"].alias("first_photo_id"),
        F.count("*").alias("copies"),
        F.count_distinct("vehicle_id").alias("vehicles"),
    )
    duplicates = join_null_safe(
        photo_digests, digest_stats.filter(F.col("copies") > 1), ["digest"]
    )
    return duplicates.select("photo_id", "first_photo_id", "copies", "vehicles")
