"""Joins that tolerate skewed keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import MICROSECOND, shift_timestamp, slot


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, usually a per-key aggregate, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, but a plain join would reuse the aggregate's partitioning. The null-safe condition
    hashes differently, which forces a reshuffle of the smaller side and allows the split.
    """
    right = lookup_df.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return df.join(right, join_conditions, how).drop(*(f"_other_{key}" for key in keys))


def join_points_to_intervals(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bound_cols: tuple[str, str],
    time_col: str,
    bucket_size: timedelta,
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Range-join each interval [start, end) to the points inside it that have the same key.

    The join key includes a time bucket, so a point is compared only with nearby intervals rather
    than every interval of a hot key. In an outer join, an interval produces one unmatched row for
    each of its buckets with no matching point; aggregate by interval afterwards.
    """
    start_col, end_col = bound_cols
    buckets = F.sequence(
        slot(start_col, bucket_size),
        slot(shift_timestamp(end_col, -MICROSECOND), bucket_size),
    )
    left = intervals.withColumn("_tile", F.explode(buckets))
    join_keys = [*keys, "_tile"]
    right = points.withColumn("_tile", slot(time_col, bucket_size)).withColumnsRenamed(
        {key: f"_point_{key}" for key in join_keys}
    )
    join_conditions = [F.col(key) == F.col(f"_point_{key}") for key in join_keys]
    join_conditions += [
        F.col(time_col) >= F.col(start_col),
        F.col(time_col) < F.col(end_col),
    ]
    join_conditions += [] if condition is None else [condition]
    return (
        left.join(right, join_conditions, how)
        .withColumns({key: F.coalesce(key, f"_point_{key}") for key in keys})
        .drop("_tile", *(f"_point_{key}" for key in join_keys))
    )
