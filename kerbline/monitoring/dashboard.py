"""Sliding-window counts per camera, updated incrementally from the shared verdict topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import HOUR, SECOND, shift_timestamp, slot
from kerbline.operators.grouping import latest_per_key
from kerbline.operators.windows import sliding_window
from kerbline.radar.verdicts import ISSUE_ORDER, VERDICT_FORMAT, VERDICT_KEY
from kerbline.sinks.upserts import KeyedLayout, KeyedTable, latest_revision_resolver
from kerbline.streaming.job import StreamJob
from kerbline.streaming.outputs import MicroBatch
from kerbline.streaming.settings import StreamSettings
from kerbline.warehouse.history import mean_finite_speed, pass_count, ticket_count

# ``page`` is an event-time bucket number. Both tables are partitioned and compacted by it.
CURRENT_VERDICTS_TABLE = KeyedLayout(
    "radar_id string, vehicle_id string, event_time timestamp, arrival_time timestamp, "
    "message_id bigint, avg_speed double, is_ticketed boolean, page bigint",
    partition_by="page",
    resolve=lambda df: latest_per_key(df, [*VERDICT_KEY, "page"], ISSUE_ORDER),
)
DASHBOARD_TABLE = KeyedLayout(
    "radar_id string, window_start timestamp, passes bigint, tickets bigint, mean_speed double, "
    "revised_at timestamp, page bigint",
    partition_by="page",
    resolve=latest_revision_resolver(["radar_id", "window_start", "page"]),
)


def run_dashboard(
    spark: SparkSession,
    topic: str,
    verdicts_table: str,
    dashboard_table: str,
    settings: StreamSettings,
    size: timedelta = 60 * SECOND,
    period: timedelta = 20 * SECOND,
    page: timedelta = HOUR,
) -> StreamJob:
    """Keep a ``DASHBOARD_TABLE`` up to date without waiting for its windows to close.

    A reissued verdict must retract the earlier one's contribution, even weeks later, which a
    streaming aggregation cannot do. The current verdicts are therefore stored in a separate table,
    and only the windows affected by a micro-batch are recomputed from their partitions. ``page`` is
    the partition duration: use a shorter one for heavy traffic, and keep it fixed for the lifetime
    of the tables.
    """
    if page < size:
        raise ValueError("a page must be at least as long as a window")
    verdicts = KeyedTable(spark, verdicts_table, CURRENT_VERDICTS_TABLE)
    dashboard = KeyedTable(spark, dashboard_table, DASHBOARD_TABLE)

    def aggregate_windows(df: DataFrame) -> DataFrame:
        agg_exprs = [pass_count(), ticket_count(), mean_finite_speed()]
        aggregated = sliding_window(df, size, period, agg_exprs, ["radar_id"])
        return aggregated.withColumn("page", slot("window_start", page)).drop(
            "window_end"
        )

    def process_batch(batch: MicroBatch) -> None:
        incoming = batch.rows.withColumnRenamed("is_Ticketed", "is_ticketed")
        verdicts.upsert(
            incoming.withColumn("page", slot("event_time", page)), batch.commit_id
        )
        page_range = F.sequence(
            *(
                slot(shift_timestamp("event_time", offset), page)
                for offset in (-size, size)
            )
        )
        pages = [
            page_id
            for (page_id,) in incoming.select(F.explode(page_range))
            .distinct()
            .collect()
        ]
        candidates = (
            verdicts.read()
            .filter(F.col("page").isin(pages))
            .join(incoming, "radar_id", "semi")
        )
        recomputed = aggregate_windows(candidates).join(
            aggregate_windows(incoming), ["radar_id", "window_start"], "semi"
        )
        dashboard.upsert(
            recomputed.withColumn("revised_at", F.current_timestamp()), batch.commit_id
        )

    return StreamJob(spark, "dashboard", settings).ingest(
        topic, VERDICT_FORMAT, process_batch
    )
