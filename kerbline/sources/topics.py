"""Read topics and other append-only Parquet directories as streams."""

from datetime import timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import MICROSECOND, MILLISECOND
from kerbline.sources.files import is_arrow_accessible, recorded_time_range
from kerbline.storage import Folder


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a directory's files as they arrive, oldest first. ``path`` may be a single file."""
    source = Folder(spark, path)
    pattern = source.path
    if source.is_file():
        # Spark only streams directories and globs, so wrap the file name in a glob pattern.
        parent, _, file_name = source.path.rpartition("/")
        pattern = f"{parent}/{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(pattern)


def compute_max_lateness(spark: SparkSession, path: str, time_column: str) -> timedelta:
    """Compute a watermark delay that drops no rows from these files, however they are batched.

    Executors read each file's min and max timestamps from its Parquet footer. The time column is
    scanned only if footer statistics are unavailable.
    """
    spans = sorted(
        _read_spans_from_metadata(spark, path, time_column)
        or _scan_spans(spark, path, time_column)
    )
    running_max = accumulate((max_ts for _, _, max_ts in spans), max)
    max_lag = max(
        (max_seen - min_ts for (_, min_ts, _), max_seen in zip(spans, running_max)),
        default=0,
    )
    return max_lag * MICROSECOND + MILLISECOND


def _read_spans_from_metadata(
    spark: SparkSession, path: str, time_column: str
) -> list[tuple] | None:
    """Return the same spans as ``_scan_spans`` from footer statistics, or None if unavailable."""
    if not is_arrow_accessible(Folder(spark, path).child("..")):
        return None
    time_range_udf = F.udf(recorded_time_range, "array<bigint>", useArrow=False)
    files_df = spark.read.format("binaryFile").load(path)
    spans = (
        files_df.withColumn("times", time_range_udf("path", F.lit(time_column)))
        .groupBy(F.unix_millis("modificationTime"))
        .agg(
            F.min(F.get("times", 0)),
            F.max(F.get("times", 1)),
            F.bool_or(F.isnull("times")),
        )
        .collect()
    )
    if any(is_missing_stats for *_, is_missing_stats in spans):
        return None
    return [
        (modified_at, min_ts, max_ts)
        for modified_at, min_ts, max_ts, _ in spans
        if min_ts is not None
    ]


def _scan_spans(spark: SparkSession, path: str, time_column: str) -> list[tuple]:
    """Scan the files and return the min and max timestamps for each file modification time."""
    df = spark.read.schema(f"{time_column} timestamp").parquet(path)
    time_micros = F.unix_micros(time_column)
    modified_at = F.unix_millis("_metadata.file_modification_time")
    spans_df = (
        df.filter(time_micros.isNotNull())
        .groupBy(modified_at)
        .agg(F.min(time_micros), F.max(time_micros))
    )
    return spans_df.collect()
