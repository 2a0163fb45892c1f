"""Queries that replay a data directory through the monitoring jobs and return the final results."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.clock import DAY
from kerbline.monitoring import (
    congestion,
    dashboard,
    positions,
    repeat_tickets,
    silence,
)
from kerbline.sinks.tables import scratch_table
from kerbline.sinks.upserts import scratch_keyed_table
from kerbline.sources.dataset import table_path
from kerbline.streaming.settings import build_replay_settings


def live_radar_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passes, tickets and mean speed per camera and sliding minute, applying reissues."""
    verdicts = scratch_table(spark, "standing", dashboard.CURRENT_VERDICTS_TABLE)
    results = scratch_keyed_table(spark, "dashboard", dashboard.DASHBOARD_TABLE)
    topic = table_path(data_dir, "verdict_messages")
    settings = build_replay_settings(spark)
    dashboard.run_dashboard(
        spark, topic, verdicts.name, results.name, settings, page=DAY
    )
    return results.read().drop("revised_at", "page")


def vehicle_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where and when each vehicle was last seen, with its overall mean speed."""
    table = scratch_keyed_table(spark, "positions", positions.POSITIONS_TABLE)
    topic = table_path(data_dir, "telemetry_messages")
    positions.run_position_tracking(
        spark, topic, table.name, build_replay_settings(spark)
    )
    return table.read().drop("message_id", "speed_sum", "shard")


def radar_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each camera's message gaps of 30+ minutes, with a null ``resumed_at`` if ongoing."""
    table = scratch_keyed_table(spark, "silences", silence.SILENCE_ALERTS_TABLE)
    topic = table_path(data_dir, "telemetry_messages")
    silence.run_silence_alerts(spark, topic, table.name, build_replay_settings(spark))
    return table.read().drop("change", "status")


def repeat_ticket_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for vehicles ticketed three times within an hour, at most one a day each."""
    table = scratch_table(spark, "ticket_alerts", repeat_tickets.TICKET_ALERTS_TABLE)
    topic = table_path(data_dir, "verdict_messages")
    repeat_tickets.run_repeat_ticket_alerts(
        spark, topic, table.name, build_replay_settings(spark)
    )
    return table.read()


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the congestion episodes detected in the telemetry stream."""
    table = scratch_table(spark, "episodes", congestion.EPISODES_TABLE)
    topic = table_path(data_dir, "telemetry_messages")
    congestion.run_congestion_watch(
        spark, topic, table.name, build_replay_settings(spark)
    )
    return table.read()
