"""Plate analysis queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plates import identity, reviews
from kerbline.sources.dataset import read_table
from kerbline.warehouse.history import load_history


def plate_read_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each camera's plate recognition accuracy against manual reviews."""
    plate_reviews = read_table(spark, data_dir, "plate_reviews")
    return reviews.compute_read_accuracy(load_history(spark, data_dir), plate_reviews)


def plate_character_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the character confusion matrix for plate recognition."""
    plate_reviews = read_table(spark, data_dir, "plate_reviews")
    return reviews.count_character_confusions(
        load_history(spark, data_dir), plate_reviews
    )


def ticket_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to five unreviewed tickets per camera for manual review."""
    plate_reviews = read_table(spark, data_dir, "plate_reviews")
    return reviews.sample_unreviewed_tickets(
        load_history(spark, data_dir), plate_reviews
    )


def suspect_plate_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets whose plate differs from the vehicle's majority plate."""
    return identity.find_suspect_reads(load_history(spark, data_dir))


def cloned_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates ticketed at two locations too far apart to travel between in the elapsed time."""
    sections = read_table(spark, data_dir, "road_sections")
    return identity.find_cloned_plates(load_history(spark, data_dir), sections)


def vehicle_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vehicle to an identity group based on shared plates."""
    return identity.build_identity_groups(load_history(spark, data_dir))
