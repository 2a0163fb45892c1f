"""Queries that train models on the earlier part of a dataset and apply them to the later part."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import utc_midnight
from kerbline.learning import (
    driving_styles,
    early_warning,
    misreads,
    plate_reader,
    traffic,
)
from kerbline.plans.scratch import create_scratch_dir
from kerbline.radar.readings import load_readings
from kerbline.sources.dataset import read_table
from kerbline.warehouse.history import load_history


def train_plate_reader(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 3, 12)
) -> DataFrame:
    """Train on reviewed photos before the cutoff and predict the plates in later photos."""
    photos = read_table(spark, data_dir, "vehicle_photos")
    reviews = read_table(spark, data_dir, "plate_reviews")
    is_new = F.col("captured_at") >= utc_midnight(cutoff_date)
    model_path = f"{create_scratch_dir(spark, 'plate-reader')}/model"
    plate_reader.train_plate_reader(photos.filter(~is_new), reviews, model_path)
    model_loader = plate_reader.load_plate_reader(spark, model_path)
    return plate_reader.predict_plates(photos.filter(is_new), model_loader)


def early_ticket_prediction(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 3, 12)
) -> DataFrame:
    """Predict each new pass's probability of being ticketed from its first three readings."""
    return early_warning.predict_tickets(
        load_readings(spark, data_dir), utc_midnight(cutoff_date)
    )


def misread_risk(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 2, 17)
) -> DataFrame:
    """Predict the risk that each new ticket's plate was misread, to prioritise manual review."""
    reviews = read_table(spark, data_dir, "plate_reviews")
    return misreads.predict_misread_risk(
        load_history(spark, data_dir), reviews, utc_midnight(cutoff_date)
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 2, 24)
) -> DataFrame:
    """Forecast hourly passes per district for the week starting at the cutoff."""
    sections = read_table(spark, data_dir, "road_sections")
    return traffic.forecast_passes(
        load_history(spark, data_dir), sections, utc_midnight(cutoff_date)
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a radar's traffic suggests an accident, a closure or a faulty camera."""
    sections = read_table(spark, data_dir, "road_sections")
    return traffic.find_anomalies(load_history(spark, data_dir), sections)


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster complete passes into four groups by their speed profile along the section."""
    profiles = driving_styles.build_speed_profiles(load_readings(spark, data_dir))
    return driving_styles.cluster_profiles(profiles)
