"""Sessionization: group each key's rows into sessions separated by an inactivity gap.

Batch input is never sorted by key. Time is divided into buckets as wide as the gap. Rows within a
bucket are always less than a gap apart, so a regular aggregation reduces each bucket to one span.
Only the spans are sorted and merged, and their count per key is bounded by elapsed time regardless
of key skew.

A span has ``first_time`` and ``last_time``, both inclusive.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    MICROSECOND,
    to_interval_string,
    to_micros,
    micros_between,
    slot,
    resolve_window_time_column,
)
from kerbline.operators.joins import join_null_safe


class Measure(NamedTuple):
    """A value to aggregate over a session.

    ``combine`` must be an aggregate function that can be reapplied to its own partial results, such
    as ``F.sum``, ``F.min``, ``F.max`` or ``concatenate``.
    """

    combine: Callable[[Column], Column]
    value: Column


Measures = Mapping[str, Measure]


def build_agg_exprs(measures: Measures) -> list[Column]:
    return [
        measure.combine(measure.value).alias(name) for name, measure in measures.items()
    ]


def concatenate(lists: Column) -> Column:
    """Aggregate arrays into a single sorted array."""
    return F.sort_array(F.flatten(F.collect_list(lists)))


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Measures,
    time_col: str = "event_time",
) -> DataFrame:
    """Return one span per session with its measures. A pause of exactly ``gap`` starts a new one.

    On a watermarked stream, each session is emitted once, after the watermark closes it.
    """
    if gap <= MICROSECOND:
        raise ValueError("the gap must be longer than a microsecond")
    if not df.isStreaming:
        combiners = {name: measure.combine for name, measure in measures.items()}
        return merge_spans(
            aggregate_bucket_spans(df, keys, gap, measures, time_col),
            keys,
            gap,
            combiners,
        )
    # Subtract a microsecond because session_window merges rows that are exactly one gap apart.
    window = F.session_window(
        resolve_window_time_column(df, time_col)[0],
        to_interval_string(gap - MICROSECOND),
    )
    return (
        df.groupBy(*keys, window)
        .agg(*_build_span_aggs(time_col, measures))
        .drop("session_window")
    )


def aggregate_bucket_spans(
    df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Measures,
    time_col: str = "event_time",
) -> DataFrame:
    """Return one span per key and non-empty time bucket (``cell``) of width ``gap``."""
    return df.groupBy(*keys, slot(time_col, gap).alias("cell")).agg(
        *_build_span_aggs(time_col, measures)
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta | Column,
    combiners: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Merge each key's spans that overlap or are less than ``gap`` apart.

    ``combiners`` maps column names to their aggregate functions. For a per-key gap, pass a column
    of microseconds.
    """
    return (
        _assign_session_ids(spans, keys, gap)
        .groupBy(*keys, "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *(combine(F.col(name)).alias(name) for name, combine in combiners.items()),
        )
        .drop("session")
    )


def with_session_measures(
    df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Measures,
    time_col: str = "event_time",
) -> DataFrame:
    """Add to each row the measures aggregated over its entire session."""
    session_window = Window.partitionBy(*keys, "session")
    bucket_measures = _assign_session_ids(
        aggregate_bucket_spans(df, keys, gap, measures, time_col), keys, gap
    ).select(
        *keys,
        "cell",
        *(
            m.combine(F.col(name)).over(session_window).alias(name)
            for name, m in measures.items()
        ),
    )
    return join_null_safe(
        df.withColumn("cell", slot(time_col, gap)), bucket_measures, [*keys, "cell"]
    ).drop("cell")


def _build_span_aggs(time_col: str, measures: Measures) -> list[Column]:
    return [
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        *build_agg_exprs(measures),
    ]


def _assign_session_ids(
    spans: DataFrame, keys: Sequence[str], gap: timedelta | Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = micros_between(prev_max_end, "first_time")
    is_new_session = F.when(
        idle_micros < (to_micros(gap) if isinstance(gap, timedelta) else gap), 0
    ).otherwise(1)
    return spans.withColumn("session", is_new_session).withColumn(
        "session", F.sum("session").over(window)
    )
