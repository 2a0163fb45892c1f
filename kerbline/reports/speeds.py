"""Percentiles of reported speeds, the usual basis for setting a speed limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import utc_hour
from kerbline.operators.quantiles import exact_percentiles


def compute_speed_percentiles(readings_df: DataFrame) -> DataFrame:
    """Compute the exact median, 85th and 95th percentile speed for each section."""
    percentiles_df = exact_percentiles(
        readings_df, ["radar_id"], "speed", {"p50": 50, "p85": 85, "p95": 95}
    )
    return percentiles_df.withColumnRenamed("count", "readings")


def estimate_hourly_speed_percentiles(
    readings_df: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate median and 85th percentile speed by section and UTC hour, using bounded-size sketches."""
    estimates = F.percentile_approx("speed", [0.5, 0.85], int(1 / rank_error))
    return readings_df.groupBy(
        "radar_id", utc_hour("event_time").alias("hour_of_day")
    ).agg(
        F.count("*").alias("readings"),
        estimates[0].alias("p50"),
        estimates[1].alias("p85"),
    )
