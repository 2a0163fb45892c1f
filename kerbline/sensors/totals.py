"""Streaming temperature totals over tumbling and sliding windows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kerbline.functions.clock import MINUTE, SECOND, STREAM_TIME_COLUMN
from kerbline.operators.windows import sliding_window, tumbling_window
from kerbline.radar.readings import stream_readings
from kerbline.sinks.console import DEFAULT_CONSOLE_ROWS, print_rows
from kerbline.sinks.tables import Table, TableLayout
from kerbline.sources.dataset import SCHEMAS
from kerbline.sources.messages import (
    Field,
    MessageFormat,
    decode,
    get_valid_records,
    deduplicate_messages,
)
from kerbline.streaming.job import StreamJob
from kerbline.streaming.outputs import MicroBatch
from kerbline.streaming.settings import StreamSettings

TEMPERATURE_FORMAT = MessageFormat(
    [Field("temp", LongType())], SCHEMAS["temperature_messages"]
)

# Default windows: 10-second tumbling, or 60-second sliding every 20 seconds.
FIXED_WINDOW_SIZE = 10 * SECOND
SLIDING_WINDOW_SIZE = 60 * SECOND
SLIDING_WINDOW_PERIOD = 20 * SECOND

TOTALS_TABLE = TableLayout(
    "window_start timestamp, window_end timestamp, total bigint, readings bigint"
)
SENSOR_TOTALS_TABLE = TableLayout(f"sensor_id bigint, {TOTALS_TABLE.schema}")
CONDITIONS_TABLE = TableLayout(
    "window_start timestamp, speed_readings bigint, mean_speed double, "
    "temp_readings bigint, mean_temp double"
)


def parse_temperatures(messages: DataFrame) -> DataFrame:
    """Decode stored messages into valid, deduplicated records with an integer ``temp``."""
    return deduplicate_messages(get_valid_records(decode(messages, TEMPERATURE_FORMAT)))


def stream_temperatures(job: StreamJob, topic: str) -> DataFrame:
    return job.records(topic, TEMPERATURE_FORMAT)


def compute_window_totals(
    temperatures: DataFrame,
    size: timedelta,
    period: timedelta | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``total`` and the number of ``readings`` per window.

    Windows are sliding if ``period`` is set and tumbling otherwise. A total that overflows 64 bits
    becomes null, so that a faulty sensor cannot fail the stream.
    """
    aggregations = [F.try_sum("temp").alias("total"), F.count("*").alias("readings")]
    return sliding_window(temperatures, size, period or size, aggregations, keys)


def run_temperature_totals(
    spark: SparkSession,
    topic: str,
    table_name: str | None,
    settings: StreamSettings,
    size: timedelta = FIXED_WINDOW_SIZE,
    period: timedelta | None = None,
    per_sensor: bool = False,
    console_rows: int | None = DEFAULT_CONSOLE_ROWS,
) -> StreamJob:
    """Print each window's total when the window closes, and append it to ``table_name`` if set.

    The table must exist as a ``TOTALS_TABLE``, or as a ``SENSOR_TOTALS_TABLE`` for ``per_sensor``.
    With a table, the console shows the latest ``console_rows`` rows of each micro-batch. Without
    one, or if ``console_rows`` is None, it shows all rows. The ``overflow`` metric in the query
    progress counts the totals that overflowed.
    """
    layout = SENSOR_TOTALS_TABLE if per_sensor else TOTALS_TABLE
    table = table_name and Table(spark, table_name, layout)

    def write_batch(batch: MicroBatch) -> None:
        if table:
            table.append(batch.rows, batch.commit_id)
        sorted_df = batch.rows.orderBy(F.desc("window_start"))
        print_rows(
            sorted_df,
            f"Totals of batch {batch.number}",
            console_rows if table else None,
        )

    job = StreamJob(spark, "temperature-totals", settings)
    keys = ["sensor_id"] if per_sensor else []
    totals_df = compute_window_totals(
        stream_temperatures(job, topic), size, period, keys
    )
    overflow_count = F.count_if(F.col("total").isNull()).alias("windows")
    return job.run(totals_df.observe("overflow", overflow_count), write_batch)


def run_road_conditions(
    spark: SparkSession,
    telemetry: str,
    temperatures: str,
    table_name: str,
    settings: StreamSettings,
    size: timedelta = 5 * MINUTE,
) -> StreamJob:
    """Append the citywide mean speed and temperature per window to a ``CONDITIONS_TABLE``.

    The streams are unioned rather than joined, so the state is one row per open window. A window
    closes when the watermark of the slower stream passes its end.
    """
    table = Table(spark, table_name, CONDITIONS_TABLE)
    job = StreamJob(spark, "road-conditions", settings)
    speeds = stream_readings(job, telemetry).select(STREAM_TIME_COLUMN, "speed")
    temps = stream_temperatures(job, temperatures).select(STREAM_TIME_COLUMN, "temp")
    aggregations = [
        F.count("speed").alias("speed_readings"),
        F.avg("speed").alias("mean_speed"),
        F.count("temp").alias("temp_readings"),
        F.avg("temp").alias("mean_temp"),
    ]
    conditions_df = tumbling_window(
        speeds.unionByName(temps, allowMissingColumns=True), size, aggregations
    )
    return job.run(
        conditions_df.drop("window_end"),
        lambda batch: table.append(batch.rows, batch.commit_id),
    )
