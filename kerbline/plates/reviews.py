"""Compare recognised plates with manual reviews of the same photos."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.plates import normalise_plate
from kerbline.operators.grouping import latest_per_key, top_n_per_key
from kerbline.operators.joins import join_null_safe
from kerbline.warehouse.history import deduplicate_tickets


def read_plate() -> Column:
    """Return a verdict's recognised plate, normalised and aliased as ``read_plate``."""
    return normalise_plate("license_plate").alias("read_plate")


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review per photo, adding the normalised plate as ``reviewed_plate``."""
    latest_reviews = latest_per_key(
        reviews, ["image_url"], ["reviewed_at", "review_id"]
    )
    return latest_reviews.withColumn("reviewed_plate", normalise_plate("plate"))


def with_reviewed_plate(tickets: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``reviewed_plate``, which is null if the photo has no manually reviewed plate."""
    reviewed_plates = get_latest_reviews(reviews.drop("plate_at")).select(
        "image_url", "reviewed_plate"
    )
    return join_null_safe(tickets, reviewed_plates, ["image_url"], "left")


def compute_read_accuracy(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute per-camera accuracy, with counts of recognised, reviewed and correct plates."""
    tickets = deduplicate_tickets(history, "radar_id", "image_url", read_plate())
    return (
        with_reviewed_plate(tickets, reviews)
        .groupBy("radar_id")
        .agg(
            F.count("*").alias("tickets"),
            F.count("read_plate").alias("with_plate"),
            F.count("reviewed_plate").alias("checked"),
            F.count_if(F.col("read_plate") == F.col("reviewed_plate")).alias("correct"),
        )
        .withColumn("accuracy", F.try_divide("correct", "checked"))
    )


def count_character_confusions(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count (true, recognised) character pairs where both plates have the same length."""
    tickets = deduplicate_tickets(history, "image_url", read_plate())
    char_pairs = F.arrays_zip(
        F.split("reviewed_plate", "").alias("true_char"),
        F.split("read_plate", "").alias("read_char"),
    )
    true_char_total = F.sum("occurrences").over(Window.partitionBy("true_char"))
    return (
        with_reviewed_plate(tickets, reviews)
        .filter(F.length("read_plate") == F.length("reviewed_plate"))
        .select(F.inline(char_pairs))
        .groupBy("true_char", "read_char")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("share", F.col("occurrences") / true_char_total)
    )


def sample_unreviewed_tickets(
    history: DataFrame, reviews: DataFrame, per_radar: int = 5, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``per_radar`` unreviewed tickets with a photo from each camera.

    Tickets are ranked by a seeded hash of their id, so the sample does not depend on row order.
    """
    with_photo = history.filter(F.col("image_url").isNotNull())
    reviewed_urls = reviews.select("image_url").distinct()
    eligible = deduplicate_tickets(
        join_null_safe(with_photo, reviewed_urls, ["image_url"], "left_anti"),
        "radar_id",
        "image_url",
    )
    sample_hash = F.xxhash64(F.lit(seed), "verdict_id")
    sampled = top_n_per_key(
        eligible, ["radar_id"], [sample_hash, "verdict_id"], per_radar
    )
    eligible_counts = eligible.groupBy("radar_id").agg(F.count("*").alias("eligible"))
    return sampled.join(eligible_counts, "radar_id").select(
        "verdict_id", "radar_id", "image_url", "eligible"
    )
