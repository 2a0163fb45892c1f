"""Incrementally maintained summary of verdicts per radar and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import utc_date
from kerbline.functions.numbers import finite_or_null
from kerbline.sinks.tables import Table, TableLayout
from kerbline.sources.dataset import SCHEMAS
from kerbline.warehouse.history import (
    mean_finite_speed,
    pass_count,
    ticket_count,
    vehicle_count,
)

LOADED_VERDICTS_TABLE = TableLayout(
    f"{SCHEMAS['verdict_history']}, verdict_date date", partition_by="verdict_date"
)
SUMMARY_TABLE = TableLayout(
    "radar_id string, verdict_date date, passes bigint, tickets bigint, vehicles bigint, "
    "mean_speed double, max_speed double",
    partition_by="verdict_date",
)


def apply_incremental_load(
    batch: DataFrame, verdicts_table: str, summary_table: str
) -> None:
    """Append the batch's new verdicts and refresh the summary for the affected days only.

    Distinct vehicle counts are not additive across loads, so those days are recomputed from their
    stored verdicts. This makes the load idempotent and safe to retry after a failure.
    """
    verdicts = Table(batch.sparkSession, verdicts_table, LOADED_VERDICTS_TABLE)
    summary = Table(batch.sparkSession, summary_table, SUMMARY_TABLE)
    summary.recover()
    incoming = batch.withColumn("verdict_date", utc_date("event_time"))
    affected_days = verdicts.partitions_of(incoming)
    existing = verdicts.read_partitions(affected_days)
    verdicts.append(
        incoming.dropDuplicates(["verdict_id"]).join(
            existing, "verdict_id", "left_anti"
        )
    )
    summary.replace_partitions(
        summarise_verdicts(verdicts.read_partitions(affected_days))
    )


def summarise_verdicts(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy("radar_id", "verdict_date").agg(
        pass_count(),
        ticket_count(),
        vehicle_count(),
        mean_finite_speed(),
        F.max(finite_or_null("avg_speed")).alias("max_speed"),
    )
