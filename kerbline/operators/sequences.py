"""Time-ordered per-key operators that avoid sorting a whole key in one task.

Each key's rows are partitioned into time slices and sorted within each slice. State from earlier
slices is passed in as a few carry-over rows, which are dropped from the result. The slice duration
decreases as the input grows.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    MINUTE,
    to_micros,
    micros_between,
    shift_timestamp,
    slot,
)
from kerbline.operators.grouping import top_n_per_key
from kerbline.operators.joins import join_null_safe
from kerbline.operators.rows import union_all
from kerbline.plans.scratch import materialise
from kerbline.plans.sizing import estimate_slice_duration

_MAX_SLICE_DURATION = 10 * MINUTE

# At this ratio of slice duration to lookback, about 6% of rows are copied into a second slice.
_LOOKBACKS_PER_SLICE = 16

# Spark's default window group limit: the largest per-key top-N it applies before the shuffle.
_THROTTLE_STEP_ROWS = 1000


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: timedelta | None = None,
    slice_duration: timedelta | None = None,
) -> DataFrame:
    """Add the preceding row of the same key as a ``previous`` struct, dropping rows without one.

    ``order_by`` must start with the time column and order each key's rows without ties. If
    ``lookback`` is set, only consecutive rows less than that far apart are paired.
    ``slice_duration`` overrides the estimated duration and does not affect the result.
    """
    time_col = order_by[0]
    min_overlap_slice = lookback and lookback * _LOOKBACKS_PER_SLICE
    slice_duration = slice_duration or estimate_slice_duration(
        df, min_overlap_slice or _MAX_SLICE_DURATION
    )
    if min_overlap_slice and slice_duration >= min_overlap_slice:
        # Copying the end of each slice into the next requires only one shuffle.
        slice_ids = F.sequence(
            slot(time_col, slice_duration),
            slot(shift_timestamp(time_col, lookback), slice_duration),
        )
        sliced = df.withColumn("_slice", F.explode(slice_ids))
    else:
        with_slice_id = df.withColumn("_slice", slot(time_col, slice_duration))
        sliced = _carry_forward_last_rows(with_slice_id, keys, order_by)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    non_key_cols = [name for name in df.columns if name not in keys]
    previous = F.struct(
        *(F.lag(name).over(slice_window).alias(name) for name in non_key_cols)
    )
    elapsed_us = micros_between(f"previous.{time_col}", time_col)
    return (
        sliced.withColumn("previous", previous)
        .filter(F.col("_slice") == slot(time_col, slice_duration))
        .filter(
            elapsed_us.isNotNull()
            if lookback is None
            else elapsed_us < to_micros(lookback)
        )
        .drop("_slice")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    combiner: Callable[[Column], Column],
    output_col: str,
    strictly_earlier: bool = False,
    backwards: bool = False,
    slice_duration: timedelta | None = None,
) -> DataFrame:
    """Add ``output_col``, the running aggregate of ``value_col`` per key in time order.

    ``combiner`` must be ``F.sum``, ``F.min`` or ``F.max``. Rows with the same timestamp are all
    included, or all excluded with ``strictly_earlier``. ``backwards`` aggregates from the latest
    row to the earliest. With no keys, the aggregate covers the whole table, still in parallel.
    """
    direction = -1 if backwards else 1
    slice_duration = slice_duration or estimate_slice_duration(df, _MAX_SLICE_DURATION)
    sliced = df.withColumns(
        {
            "_slice": slot(time_col, slice_duration) * direction,
            "_position": F.unix_micros(time_col) * direction,
        }
    )
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_rows = (
        sliced.groupBy(*keys, "_slice")
        .agg(
            combiner(F.col(value_col)).alias(value_col),
            (F.min("_position") - 1).alias("_position"),
        )
        .withColumns(
            {
                value_col: combiner(F.col(value_col)).over(prior_slices_window),
                "_carried": F.lit(True),
            }
        )
        .filter(F.col(value_col).isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_position")
        .rangeBetween(Window.unboundedPreceding, -1 if strictly_earlier else 0)
    )
    return (
        sliced.unionByName(carry_over_rows, allowMissingColumns=True)
        .withColumn(output_col, combiner(F.col(value_col)).over(running_window))
        .filter(F.col("_carried").isNull())
        .drop("_slice", "_position", "_carried")
    )


def count_open_intervals(
    intervals: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Count the ``starting`` and ``open`` intervals for each key and distinct start time ``at``.

    Intervals include their start and exclude their end. A sweep line over the start and end events
    keeps the work linear regardless of how many intervals overlap.
    """
    boundary_events = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")),
        F.struct(end.alias("at"), F.lit(-1).alias("change")),
    )
    deltas = (
        intervals.select(*keys, F.inline(boundary_events))
        .groupBy(*keys, "at")
        .agg(
            F.count_if(F.col("change") > 0).alias("starting"),
            F.count("*").alias("edges"),
        )
        .withColumn("change", 2 * F.col("starting") - F.col("edges"))
    )
    open_counts = with_running_aggregate(deltas, keys, "at", "change", F.sum, "open")
    return open_counts.filter(F.col("starting") > 0).select(
        *keys, "at", "starting", "open"
    )


def compute_rolling_counts(
    df: DataFrame, keys: Sequence[str], time_col: str, window_size: timedelta
) -> DataFrame:
    """Count the rows in (at - window_size, at] as ``recent``, per key and distinct time ``at``."""
    counts = count_open_intervals(
        df, keys, F.col(time_col), shift_timestamp(time_col, window_size)
    )
    return counts.select(*keys, "at", F.col("open").alias("recent"))


def throttle(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    pause: timedelta,
    rows_per_step: int = _THROTTLE_STEP_ROWS,
) -> DataFrame:
    """Keep each key's first row and every row at least ``pause`` after the last retained row.

    Each decision depends on the previous one, so the algorithm is iterative. A step processes the
    earliest ``rows_per_step`` rows of every key, which completes typical keys in one step and
    advances a hot key by at least ``pause``.
    """
    if pause <= timedelta():
        raise ValueError("the pause must be positive")

    def append_if_due(acc: Column, row: Column) -> Column:
        is_due = micros_between(
            F.element_at(acc, -1)[time_col], row[time_col]
        ) >= to_micros(pause)
        return F.when(is_due, F.array_append(acc, row)).otherwise(acc)

    row_struct = F.struct(
        time_col, *(name for name in df.columns if name not in (*keys, time_col))
    )
    remaining, retained_dfs = materialise(df), []
    while not remaining.isEmpty():
        retained = materialise(
            top_n_per_key(remaining, keys, [time_col], rows_per_step)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(row_struct)).alias("rows"))
            .select(
                *keys,
                F.inline(F.aggregate("rows", F.slice("rows", 1, 1), append_if_due)),
            )
        )
        retained_dfs.append(retained)
        next_due_times = retained.groupBy(*keys).agg(
            shift_timestamp(F.max(time_col), pause).alias("_due")
        )
        eligible = join_null_safe(remaining, next_due_times, keys).filter(
            F.col(time_col) >= F.col("_due")
        )
        remaining = materialise(eligible.drop("_due"))
    return union_all(remaining, *retained_dfs)


def _carry_forward_last_rows(
    sliced: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Copy the last row of each slice into the next non-empty slice of the same key."""
    payload_cols = [
        name for name in sliced.columns if name not in (*keys, *order_by, "_slice")
    ]
    next_slice = F.lead("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
    carry_over_rows = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.max(F.struct(*order_by, *payload_cols)).alias("last"))
        .select(*keys, "last.*", next_slice.alias("_slice"))
        .filter(F.col("_slice").isNotNull())
    )
    return sliced.unionByName(carry_over_rows)
