"""Data retention: delete old unticketed verdicts and keep only their hourly totals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import HOUR, slot, time_bucket_start
from kerbline.functions.numbers import finite_or_null
from kerbline.sinks.tables import Table, TableLayout
from kerbline.storage import ManagedTempDir
from kerbline.warehouse.compaction import HISTORY_TABLE

# Each run appends its own rows, so a radar and hour may have multiple rows.
EXPIRED_TOTALS_TABLE = TableLayout(
    "radar_id string, hour_start timestamp, passes bigint, speeds bigint, speed_sum double"
)


def expire_unticketed_verdicts(
    spark: SparkSession, table_name: str, totals_table: str, cutoff: datetime
) -> None:
    """Replace a ``HISTORY_TABLE``'s unticketed verdicts older than ``cutoff`` with hourly totals.

    Tickets and verdicts with a null ``is_ticketed`` never expire. Totals are staged first and only
    take effect once the table rewrite commits, so after an interruption the next run neither loses
    nor double-counts any, regardless of its cutoff. Concurrent appends to the table are not allowed.
    """
    table = Table(spark, table_name, HISTORY_TABLE)
    totals = Table(spark, totals_table, EXPIRED_TOTALS_TABLE)

    def publish_committed_totals() -> None:
        for run_id in filter(table.has_committed, totals.staging.names("expiry-*")):
            staged_totals = spark.read.schema(totals.schema).parquet(
                totals.staging.child(run_id).path
            )
            totals.append(staged_totals, run_id)

    table.recover()
    publish_committed_totals()
    is_expired = F.col("is_ticketed").eqNullSafe(False) & (F.col("event_time") < cutoff)
    if radar_ids := table.partitions_of(table.read().filter(is_expired)):
        affected_rows = table.read_partitions(radar_ids)
        staging_dir = ManagedTempDir(totals.staging, "expiry")
        _aggregate_hourly(affected_rows.filter(is_expired)).write.parquet(
            staging_dir.path
        )
        table.replace_partitions(
            affected_rows.filter(~is_expired), staging_dir.name, also=radar_ids
        )
        publish_committed_totals()
        staging_dir.remove()


def compute_hourly_traffic(verdicts: DataFrame, expired_totals: DataFrame) -> DataFrame:
    """Return ``kept`` and ``expired`` counts and their combined mean speed per radar and hour."""
    retained_totals = _aggregate_hourly(verdicts).withColumnRenamed("passes", "kept")
    return (
        retained_totals.unionByName(expired_totals, allowMissingColumns=True)
        .groupBy("radar_id", "hour_start")
        .agg(
            F.zeroifnull(F.sum("kept")).alias("kept"),
            F.zeroifnull(F.sum("passes")).alias("expired"),
            F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
        )
    )


def _aggregate_hourly(verdicts: DataFrame) -> DataFrame:
    hour_start = time_bucket_start(slot("event_time", HOUR), HOUR)
    speed = finite_or_null("avg_speed")
    return verdicts.groupBy("radar_id", hour_start.alias("hour_start")).agg(
        F.count("*").alias("passes"),
        F.count(speed).alias("speeds"),
        F.sum(speed).alias("speed_sum"),
    )
