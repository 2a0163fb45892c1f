"""Helpers for querying the verdict history, which contains duplicates from repeated loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.numbers import finite_or_null
from kerbline.sources.dataset import read_table

UNKNOWN_DISTRICT = "unknown"


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "verdict_history")


def deduplicate_verdicts(history: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct rows of ``verdict_id`` and the given columns, shuffling only those columns."""
    return history.select("verdict_id", *columns).distinct()


def deduplicate_tickets(history: DataFrame, *columns: Column | str) -> DataFrame:
    return deduplicate_verdicts(history.filter("is_ticketed"), *columns)


def filter_known_vehicles(history: DataFrame) -> DataFrame:
    return history.filter(F.col("vehicle_id").isNotNull())


def with_district(
    df: DataFrame,
    sections: DataFrame,
    radar_col: str = "radar_id",
    output_col: str = "district",
) -> DataFrame:
    """Add the district of each row's radar. Spark broadcasts ``sections`` if it is small enough."""
    districts = sections.select(
        F.col("radar_id").alias(radar_col), F.col("district").alias(output_col)
    )
    return df.join(districts, radar_col, "left").fillna({output_col: UNKNOWN_DISTRICT})


def pass_count() -> Column:
    return F.count("*").alias("passes")


def ticket_count() -> Column:
    return F.count_if("is_ticketed").alias("tickets")


def vehicle_count() -> Column:
    return F.count_distinct("vehicle_id").alias("vehicles")


def mean_finite_speed() -> Column:
    return F.avg(finite_or_null("avg_speed")).alias("mean_speed")


def ticket_rate() -> Column:
    """Return tickets per pass for an aggregated row, or null if there are no passes."""
    return F.try_divide("tickets", "passes").alias("ticket_rate")
