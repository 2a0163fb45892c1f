"""Temperature queries that run end to end against a data directory."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbline.sensors import late_data, totals
from kerbline.sensors.totals import SLIDING_WINDOW_PERIOD, SLIDING_WINDOW_SIZE
from kerbline.sinks.tables import scratch_table
from kerbline.sources.dataset import read_table, table_path
from kerbline.streaming.settings import build_replay_settings


def temperature_totals_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the temperature stream over 10-second tumbling windows."""
    return _run_streaming_totals(spark, data_dir, totals.FIXED_WINDOW_SIZE, None)


def temperature_totals_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the temperature stream over 60-second windows that slide every 20 seconds."""
    return _run_streaming_totals(
        spark, data_dir, SLIDING_WINDOW_SIZE, SLIDING_WINDOW_PERIOD
    )


def sensor_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding-window totals per sensor."""
    table = scratch_table(spark, "sensor_totals", totals.SENSOR_TOTALS_TABLE)
    settings = build_replay_settings(spark)
    totals.run_temperature_totals(
        spark,
        _get_topic_path(data_dir),
        table.name,
        settings,
        SLIDING_WINDOW_SIZE,
        SLIDING_WINDOW_PERIOD,
        per_sensor=True,
    )
    return table.read().drop("window_end")


def speed_and_temperature_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed and mean temperature over 5-minute tumbling windows."""
    table = scratch_table(spark, "conditions", totals.CONDITIONS_TABLE)
    telemetry = table_path(data_dir, "telemetry_messages")
    settings = build_replay_settings(spark)
    totals.run_road_conditions(
        spark, telemetry, _get_topic_path(data_dir), table.name, settings
    )
    return table.read()


def watermark_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-second totals with zero allowed lateness and count dropped readings per window."""
    totals_table = scratch_table(spark, "totals", totals.TOTALS_TABLE)
    dropped_table = scratch_table(spark, "dropped", late_data.DROPPED_TABLE)
    # Stored files may not be in arrival order, so they must be processed in a single batch.
    settings = replace(
        build_replay_settings(spark), lateness=timedelta(), bytes_per_batch=None
    )
    late_data.run_closing_totals(
        spark,
        _get_topic_path(data_dir),
        totals_table.name,
        dropped_table.name,
        settings,
    )
    return late_data.summarize_kept_and_dropped(
        totals_table.read(), dropped_table.read()
    )


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tumbling-window totals from the stored messages in batch mode."""
    return totals.compute_window_totals(
        _load_temperatures(spark, data_dir), totals.FIXED_WINDOW_SIZE
    )


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding-window totals from the stored messages in batch mode."""
    return totals.compute_window_totals(
        _load_temperatures(spark, data_dir), SLIDING_WINDOW_SIZE, SLIDING_WINDOW_PERIOD
    )


def extract_json_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the typed ``temp`` field from each valid temperature message."""
    return _load_temperatures(spark, data_dir).select("message_id", "temp")


def _get_topic_path(data_dir: str) -> str:
    return table_path(data_dir, "temperature_messages")


def _run_streaming_totals(
    spark: SparkSession, data_dir: str, size: timedelta, period: timedelta | None
) -> DataFrame:
    table = scratch_table(spark, "totals", totals.TOTALS_TABLE)
    settings = build_replay_settings(spark, quarantine=True)
    totals.run_temperature_totals(
        spark, _get_topic_path(data_dir), table.name, settings, size, period
    )
    return table.read()


def _load_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.parse_temperatures(
        read_table(spark, data_dir, "temperature_messages")
    )
