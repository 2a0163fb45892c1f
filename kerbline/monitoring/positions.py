"""Track each vehicle's last known position and running mean speed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.radar.readings import TELEMETRY_FORMAT, with_lat_lon
from kerbline.sinks.upserts import KeyedLayout, KeyedTable
from kerbline.streaming.job import StreamJob
from kerbline.streaming.outputs import MicroBatch
from kerbline.streaming.settings import StreamSettings


def _aggregate_sightings(sightings: DataFrame) -> DataFrame:
    return (
        sightings.groupBy("vehicle_id", "shard")
        .agg(
            F.max(F.struct("last_seen", "message_id", "radar_id", "lat", "lon")).alias(
                "last"
            ),
            F.sum("readings").alias("readings"),
            F.sum("speed_sum").alias("speed_sum"),
        )
        .select(
            "*", "last.*", (F.col("speed_sum") / F.col("readings")).alias("avg_speed")
        )
        .drop("last")
    )


POSITIONS_TABLE = KeyedLayout(
    "vehicle_id string, radar_id string, last_seen timestamp, message_id bigint, lat double, "
    "lon double, readings bigint, speed_sum double, avg_speed double, shard int",
    partition_by="shard",
    resolve=_aggregate_sightings,
)


def run_position_tracking(
    spark: SparkSession,
    telemetry: str,
    table_name: str,
    settings: StreamSettings,
    shards: int = 16,
) -> StreamJob:
    """Upsert one row per vehicle into an existing ``POSITIONS_TABLE`` as readings arrive.

    Each micro-batch writes one partial aggregate per vehicle, so the stream keeps no per-vehicle
    state. A late reading counts towards the mean but never overwrites a newer position. The table
    is compacted per shard, and the number of shards must stay fixed for the lifetime of the table.
    """
    table = KeyedTable(spark, table_name, POSITIONS_TABLE)

    def upsert_batch(batch: MicroBatch) -> None:
        sightings = with_lat_lon(batch.rows, "location").withColumns(
            {
                "last_seen": F.col("event_time"),
                "readings": F.lit(1),
                "speed_sum": F.col("speed"),
                "avg_speed": F.col("speed"),
                "shard": F.pmod(F.xxhash64("vehicle_id"), F.lit(shards)).cast("int"),
            }
        )
        table.upsert(sightings, batch.commit_id)

    return StreamJob(spark, "positions", settings).ingest(
        telemetry, TELEMETRY_FORMAT, upsert_batch
    )
