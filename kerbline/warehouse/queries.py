"""Run the warehouse jobs over a data directory, using scratch copies of the tables they modify."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import utc_date
from kerbline.plans.scratch import materialise
from kerbline.sinks.tables import Table, scratch_table
from kerbline.sinks.upserts import scratch_keyed_table
from kerbline.sources.dataset import read_table_balanced, read_table, table_path
from kerbline.streaming.settings import build_replay_settings
from kerbline.warehouse import backfill, expiry, ticket_updates, topic_loader, versions
from kerbline.warehouse.compaction import HISTORY_TABLE
from kerbline.warehouse.history import load_history

EXPIRY_CUTOFFS = (
    datetime(2025, 1, 20, 12, 30, tzinfo=timezone.utc),
    datetime(2025, 2, 3, tzinfo=timezone.utc),
)


def verdict_topic_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the verdict topic into the history and return one row per pass."""
    table = scratch_keyed_table(spark, "verdicts", topic_loader.CURRENT_VERDICTS_TABLE)
    table.upsert(topic_loader.build_initial_verdicts(load_history(spark, data_dir)))
    topic_path = table_path(data_dir, "verdict_messages")
    settings = build_replay_settings(spark, quarantine=True)
    topic_loader.run_verdict_loader(spark, topic_path, table.name, settings)
    return table.read().drop("arrival_time", "message_id", "verdict_date")


def verdict_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every verdict version from the history and the topic, with its validity interval."""
    change_log_table = scratch_table(
        spark, "statements", versions.CHANGE_LOG_TABLE
    ).name
    versions_table = scratch_table(spark, "versions", versions.VERSIONS_TABLE).name
    store = versions.VerdictVersions(spark, change_log_table, versions_table)
    history = topic_loader.build_initial_verdicts(load_history(spark, data_dir))
    store.record(materialise(history), "history")
    topic_path = table_path(data_dir, "verdict_messages")
    settings = build_replay_settings(spark, quarantine=True)
    versions.run_version_tracking(
        spark, topic_path, change_log_table, versions_table, settings
    )
    return store.read()


def expire_unfined_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old unticketed verdicts in two runs and return the hourly traffic per radar."""
    table = scratch_table(spark, "history", HISTORY_TABLE)
    totals = scratch_table(spark, "expired", expiry.EXPIRED_TOTALS_TABLE)
    table.append(load_history(spark, data_dir).dropDuplicates(["verdict_id"]))
    for cutoff in EXPIRY_CUTOFFS:
        expiry.expire_unticketed_verdicts(spark, table.name, totals.name, cutoff)
    return expiry.compute_hourly_traffic(table.read(), totals.read())


def radar_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all days, rerun the last day and return the verdict totals per radar and day."""
    table = scratch_table(spark, "daily_verdicts", backfill.DAILY_VERDICTS_TABLE)
    date_bounds = [utc_date(agg_func("event_time")) for agg_func in (F.min, F.max)]
    first_day, last_day = (
        read_table(spark, data_dir, "telemetry_messages").agg(*date_bounds).first()
    )
    if first_day is not None:
        messages = read_table_balanced(spark, data_dir, "telemetry_messages")
        backfill.backfill(messages, table.name, first_day, last_day)
        backfill.backfill(messages, table.name, last_day, last_day)
    return backfill.compute_daily_totals(table.read())


def apply_plate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge in the manual plate reviews and return each ticket's plate and review status."""
    table = _create_tickets_table(spark, data_dir)
    ticket_updates.apply_reviews(
        read_table(spark, data_dir, "plate_reviews"), table.name
    )
    return table.read().select(
        "verdict_id", "license_plate", "review_status", "review_id"
    )


def fill_missing_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets stored without a plate, with any plate filled in from later detections."""
    table = _create_tickets_table(spark, data_dir)
    ticket_updates.fill_missing_plates(
        read_table(spark, data_dir, "text_detections"), table.name
    )
    was_missing = F.col("detection_id").isNotNull() | F.col("license_plate").isNull()
    return (
        table.read()
        .filter(was_missing)
        .select("verdict_id", "detection_id", "license_plate")
    )


def _create_tickets_table(spark: SparkSession, data_dir: str) -> Table:
    table = scratch_table(spark, "tickets", ticket_updates.TICKETS_TABLE)
    table.append(ticket_updates.build_initial_tickets(load_history(spark, data_dir)))
    return table
