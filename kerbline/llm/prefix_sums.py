"""Distributed prefix sums over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_cols: Sequence[str],
    level_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a column with the sum of ``weight`` over the preceding rows of the same group.

    Rows are ordered by ``level_cols`` and then by ``order_by``. The levels define nested partitions
    from coarsest to finest, so a task sorts only the rows of one leaf partition or the subtotals of
    one partition's children. Group and level columns must not be null. The input is read more than
    once.
    """
    partition_cols = [*group_cols, *level_cols]
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = F.zeroifnull(F.sum(weight).over(preceding_rows))
    if not level_cols:
        return df.withColumn(output_col, local_sum)
    totals = df.groupBy(*partition_cols).agg(F.sum(weight).alias(output_col))
    offsets = with_exclusive_prefix_sum(
        totals,
        f"{output_col}_",
        F.col(output_col),
        group_cols,
        level_cols[:-1],
        level_cols[-1:],
    )
    offsets = offsets.select(*partition_cols, F.col(f"{output_col}_").alias(output_col))
    return df.join(offsets, partition_cols).withColumn(
        output_col, F.col(output_col) + local_sum
    )
