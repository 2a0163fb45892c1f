"""Upsert issued and reissued verdicts into a warehouse table with one row per vehicle pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import utc_date
from kerbline.operators.grouping import latest_per_key
from kerbline.radar.readings import with_lat_lon
from kerbline.radar.verdicts import ISSUE_ORDER, VERDICT_FORMAT, VERDICT_KEY
from kerbline.sinks.upserts import KeyedLayout, KeyedTable
from kerbline.streaming.job import StreamJob
from kerbline.streaming.outputs import MicroBatch
from kerbline.streaming.settings import StreamSettings

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def _get_latest_verdicts(rows: DataFrame) -> DataFrame:
    key_columns = (*VERDICT_KEY, "verdict_date")
    value_columns = [
        name for name in rows.columns if name not in (*key_columns, "outcome")
    ]
    outcome = (
        F.when(F.col("latest.message_id").isNull(), KEPT)
        .when(F.col("in_history"), UPDATED)
        .otherwise(INSERTED)
    )
    return (
        rows.groupBy(*key_columns)
        .agg(
            F.max_by(F.struct(*value_columns), F.struct(*ISSUE_ORDER)).alias("latest"),
            F.bool_or(F.col("outcome") != INSERTED).alias("in_history"),
        )
        .select(*key_columns, "latest.*", outcome.alias("outcome"))
    )


# arrival_time and message_id identify a row's source message; they are null for historical rows.
CURRENT_VERDICTS_TABLE = KeyedLayout(
    "radar_id string, vehicle_id string, event_time timestamp, avg_speed double, "
    "lat double, lon double, is_ticketed boolean, license_plate string, image_url string, "
    "outcome string, arrival_time timestamp, message_id bigint, verdict_date date",
    partition_by="verdict_date",
    resolve=_get_latest_verdicts,
)


def build_initial_verdicts(history_df: DataFrame) -> DataFrame:
    """Build the initial load, keeping the verdict with the highest id for each vehicle pass."""
    latest_df = latest_per_key(
        with_lat_lon(history_df, "coordinates"), VERDICT_KEY, ["verdict_id"]
    )
    return latest_df.drop("verdict_id").withColumns(
        {
            "outcome": F.lit(KEPT),
            "arrival_time": F.lit(None).cast("timestamp"),
            "message_id": F.lit(None).cast("bigint"),
            "verdict_date": utc_date("event_time"),
        }
    )


def run_verdict_loader(
    spark: SparkSession, topic: str, table_name: str, settings: StreamSettings
) -> StreamJob:
    """Upsert the verdict topic into an existing ``CURRENT_VERDICTS_TABLE``.

    Each micro-batch writes only the vehicle passes it changes. Every row stores its source
    message's metadata, so delivery order does not affect the result. ``outcome`` distinguishes
    untouched historical rows from rows that a message updated or inserted.
    """
    table = KeyedTable(spark, table_name, CURRENT_VERDICTS_TABLE)

    def upsert_batch(batch: MicroBatch) -> None:
        updates_df = (
            with_lat_lon(batch.rows, "coordinates")
            .withColumnRenamed("is_Ticketed", "is_ticketed")
            .withColumns(
                {"outcome": F.lit(INSERTED), "verdict_date": utc_date("event_time")}
            )
        )
        table.upsert(updates_df, batch.commit_id)

    return StreamJob(spark, "verdict-loader", settings).ingest(
        topic, VERDICT_FORMAT, upsert_batch
    )
