"""Size checks and estimates that operators use to choose an execution strategy."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import DAY, SECOND

_TASK_BYTES = 128 << 20
_BROADCAST_BYTES = 64 << 20


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect all rows, or return None if there are more than ``max_rows``. Never truncates."""
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def fits_broadcast(rows: DataFrame, row_bytes: Column | int) -> bool:
    """Check whether a batch DataFrame fits the broadcast limit, given its in-memory row size."""
    return (
        rows.agg(F.sum(F.lit(row_bytes).cast("long"))).first()[0] or 0
    ) <= _BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a batch DataFrame if it fits; otherwise leave it to a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(rows, row_bytes) else rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly avoids AQE coalescing."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the input size from plan statistics, without running a job.

    Sources of unknown size are reported as very large.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def estimate_slice_duration(rows: DataFrame, max_duration: timedelta) -> timedelta:
    """Estimate the longest time slice that one task can sort, up to ``max_duration``.

    Assumes worst-case skew, with all input on one key in one day. The duration shrinks as the input
    grows, down to one second at about ten terabytes.
    """
    seconds = DAY.total_seconds() * _TASK_BYTES / max(estimate_input_bytes(rows), 1)
    return (
        max_duration
        if seconds >= max_duration.total_seconds()
        else max(int(seconds), 1) * SECOND
    )
