"""Epoch-aligned event-time windows for batch DataFrames and watermarked streams."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    to_interval_string,
    shift_timestamp,
    resolve_window_time_column,
)


def sliding_window(
    df: DataFrame,
    size: timedelta,
    period: timedelta,
    aggregates: Sequence[Column],
    keys: Sequence[str] = (),
    time_col: str = "event_time",
) -> DataFrame:
    """Aggregate over windows of ``size`` that start every ``period``.

    The result contains the keys, ``window_start`` (inclusive), ``window_end`` (exclusive) and the
    aggregates. Empty windows are omitted.
    """
    if not timedelta() < period <= size:
        raise ValueError("the period must be positive and no longer than the window")
    window_time, offset = resolve_window_time_column(df, time_col)
    window = F.window(
        window_time,
        to_interval_string(size),
        to_interval_string(period),
        to_interval_string(offset % period),
    )
    aggregated = df.groupBy(*keys, window).agg(*aggregates)
    return aggregated.select(
        *keys,
        shift_timestamp("window.start", -offset).alias("window_start"),
        shift_timestamp("window.end", -offset).alias("window_end"),
        *aggregated.columns[len(keys) + 1 :],
    )


def tumbling_window(
    df: DataFrame,
    size: timedelta,
    aggregates: Sequence[Column],
    keys: Sequence[str] = (),
    time_col: str = "event_time",
) -> DataFrame:
    """Aggregate over contiguous, non-overlapping windows of ``size``, counting each row once."""
    return sliding_window(df, size, size, aggregates, keys, time_col)
