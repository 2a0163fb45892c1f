"""Data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.quality import evidence, feed, verdicts
from kerbline.radar.passes import compute_verdicts
from kerbline.radar.readings import load_readings
from kerbline.sources.dataset import read_table_balanced, read_table
from kerbline.warehouse.history import load_history


def verdict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all enforcement rule violations in the stored verdicts."""
    sections = read_table(spark, data_dir, "road_sections")
    return verdicts.find_rule_violations(load_history(spark, data_dir), sections)


def double_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate tickets for the same pass."""
    return verdicts.find_double_tickets(load_history(spark, data_dir))


def late_verdict_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets to issue, withdraw or merge once late readings are included."""
    return verdicts.find_late_corrections(load_readings(spark, data_dir))


def evidence_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets without a photo and photos without a ticket."""
    photos = read_table(spark, data_dir, "vehicle_photos")
    return evidence.reconcile_evidence(
        compute_verdicts(load_readings(spark, data_dir)), photos
    )


def duplicate_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical photos, which indicate frozen cameras or misfiled evidence."""
    return evidence.find_duplicate_photos(read_table(spark, data_dir, "vehicle_photos"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types in telemetry payloads, and when each was first and last seen."""
    return feed.profile_schema_drift(
        read_table_balanced(spark, data_dir, "telemetry_messages")
    )


def radar_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily delivery metrics per camera, for tuning the streams' allowed lateness."""
    return feed.compute_feed_health(
        read_table_balanced(spark, data_dir, "telemetry_messages")
    )


def glitch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets issued or missed only because of implausible speed readings."""
    return verdicts.find_glitch_verdicts(load_readings(spark, data_dir))


def resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings resent under different message ids, which the broker cannot deduplicate."""
    return feed.find_resent_readings(load_readings(spark, data_dir))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and tickets based on incomplete data for each candidate allowed lateness."""
    return feed.compute_lateness_tradeoff(load_readings(spark, data_dir))
