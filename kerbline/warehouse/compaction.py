"""Compaction of warehouse tables fragmented by small and repeated appends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import utc_date
from kerbline.plans.scratch import materialise
from kerbline.sinks.tables import Table, TableLayout
from kerbline.sources.dataset import SCHEMAS

HISTORY_TABLE = TableLayout(SCHEMAS["verdict_history"], partition_by="radar_id")


def compact(
    spark: SparkSession, table_name: str, radars: list[str] | None = None
) -> DataFrame:
    """Deduplicate the given radars' partitions of a verdict table and rewrite them as large files.

    Supports a ``HISTORY_TABLE``, the radar job's ``WAREHOUSE_TABLE`` or any table with the same
    partitioning and id, time and flag columns. Verdicts with a null id are all retained.

    An interrupted compaction loses no data and is completed by the next run. Concurrent appends to
    these partitions are not allowed. Returns the row counts before and after, per radar and day.
    """
    table_exists = spark.catalog.tableExists(table_name)
    schema = (
        spark.table(table_name).schema.toDDL() if table_exists else HISTORY_TABLE.schema
    )
    table = Table(spark, table_name, TableLayout(schema, HISTORY_TABLE.partition_by))
    table.recover()

    def read_verdicts() -> DataFrame:
        return table.read() if radars is None else table.read_partitions(radars)

    verdict_date = utc_date("event_time").alias("verdict_date")
    counts_before = materialise(
        read_verdicts()
        .groupBy("radar_id", verdict_date)
        .agg(F.count("*").alias("rows_before"))
    )
    has_id = F.col("verdict_id").isNotNull()
    deduplicated = read_verdicts().filter(has_id).dropDuplicates(["verdict_id"])
    table.replace_partitions(deduplicated.unionByName(read_verdicts().filter(~has_id)))
    count_exprs = [
        F.count("*").alias("rows_after"),
        F.count_if("is_ticketed").alias("tickets_after"),
    ]
    counts_after = read_verdicts().groupBy("radar_id", verdict_date).agg(*count_exprs)
    return counts_before.join(counts_after, ["radar_id", "verdict_date"])
