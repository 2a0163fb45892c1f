"""SCD Type 2 history of verdicts and their validity periods, for auditing disputed fines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import utc_date
from kerbline.operators.joins import join_null_safe
from kerbline.radar.verdicts import ISSUE_ORDER, VERDICT_FORMAT, VERDICT_KEY
from kerbline.sinks.tables import Table, TableLayout
from kerbline.sinks.upserts import KeyedLayout, KeyedTable, latest_revision_resolver
from kerbline.streaming.job import StreamJob
from kerbline.streaming.outputs import MicroBatch
from kerbline.streaming.settings import StreamSettings

_PASS_KEY = (*VERDICT_KEY, "verdict_date")
_TRACKED_COLUMNS = ("avg_speed", "is_ticketed", "license_plate", "image_url")
_PASS_KEY_SCHEMA = "radar_id string, vehicle_id string, event_time timestamp"
_TRACKED_SCHEMA = (
    "avg_speed double, is_ticketed boolean, license_plate string, image_url string"
)

# Append-only log of all verdicts. arrival_time and message_id are null for historical rows.
CHANGE_LOG_TABLE = TableLayout(
    f"{_PASS_KEY_SCHEMA}, {_TRACKED_SCHEMA}, arrival_time timestamp, message_id bigint, "
    "verdict_date date",
    partition_by="verdict_date",
)
VERSIONS_TABLE = KeyedLayout(
    f"{_PASS_KEY_SCHEMA}, version bigint, {_TRACKED_SCHEMA}, valid_from timestamp, "
    "valid_to timestamp, revised_at timestamp, verdict_date date",
    partition_by="verdict_date",
    resolve=latest_revision_resolver(_PASS_KEY),
)


class VerdictVersions:
    """Maintains an existing ``CHANGE_LOG_TABLE`` and the ``VERSIONS_TABLE`` derived from it.

    The log also retains records that changed nothing, because a late-arriving record can fall
    between two identical ones.
    """

    def __init__(self, spark: SparkSession, statements_table: str, versions_table: str):
        self._statements = Table(spark, statements_table, CHANGE_LOG_TABLE)
        self._versions = KeyedTable(spark, versions_table, VERSIONS_TABLE)

    def record(self, changes_df: DataFrame, commit_id: str) -> None:
        """Append stored or cached records to the log and rebuild versions for the affected keys."""
        self._statements.append(
            changes_df.select(self._statements.schema.names), commit_id
        )
        log_df = self._statements.read_partitions(
            self._statements.partitions_of(changes_df)
        )
        affected_df = join_null_safe(
            log_df, changes_df.select(*_PASS_KEY).distinct(), _PASS_KEY
        )
        versions_df = _build_scd2_versions(affected_df).withColumn(
            "revised_at", F.current_timestamp()
        )
        self._versions.upsert(versions_df, commit_id)

    def read(self) -> DataFrame:
        return self._versions.read().drop("revised_at", "verdict_date")

    def standing_at(self, as_of: datetime) -> DataFrame:
        """Return the version of each verdict that was valid at the timezone-aware ``as_of``."""
        has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
        not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
        return self.read().filter(has_started & not_expired)


def run_version_tracking(
    spark: SparkSession,
    topic: str,
    statements_table: str,
    versions_table: str,
    settings: StreamSettings,
) -> StreamJob:
    """Stream the verdict topic into the change log and versions tables of ``VerdictVersions``."""
    versions = VerdictVersions(spark, statements_table, versions_table)

    def record_batch(batch: MicroBatch) -> None:
        changes_df = batch.rows.withColumnRenamed("is_Ticketed", "is_ticketed")
        versions.record(
            changes_df.withColumn("verdict_date", utc_date("event_time")),
            batch.commit_id,
        )

    return StreamJob(spark, "verdict-versions", settings).ingest(
        topic, VERDICT_FORMAT, record_batch
    )


def _build_scd2_versions(log_df: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_PASS_KEY).orderBy(*ISSUE_ORDER)
    tracked = F.struct(*_TRACKED_COLUMNS)
    flagged_df = log_df.withColumn(
        "repeats", tracked.eqNullSafe(F.lag(tracked).over(window))
    )
    return flagged_df.filter("not repeats").withColumns(
        {
            "version": F.row_number().over(window).cast("bigint"),
            "valid_from": F.col("arrival_time"),
            "valid_to": F.lead("arrival_time").over(window),
        }
    )
