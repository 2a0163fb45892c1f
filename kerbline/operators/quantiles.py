"""Exact per-key percentiles that avoid sorting all of a key's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import floor_div
from kerbline.operators.joins import join_null_safe
from kerbline.plans.scratch import materialise

# Log-scale bins have a relative width of about 0.003%, so the value range need not be known.
_BINS_PER_LOG_UNIT = 2**15


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the ``count`` of values per key and one named column for each percentile.

    Uses the nearest-rank method: percentile p is the value at 1-based position
    ceil(p * count / 100), with no interpolation. Values must be finite. A histogram locates the
    narrow bin containing each position, and only the distinct values in those bins are sorted.
    """
    if not all(0 < percent <= 100 for percent in percentiles.values()):
        raise ValueError("percentiles must lie above 0 and not above 100")
    abs_bin = F.floor(F.log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT)
    signed_bin = F.when(F.col(value_col) < 0, -abs_bin).otherwise(abs_bin)
    binned = materialise(df.select(*keys, value_col, signed_bin.alias("bin")))
    target_bins = _find_target_bins(binned, keys, percentiles)
    bin_window = Window.partitionBy(*keys, "percentile").orderBy(value_col)
    candidates = (
        join_null_safe(binned, target_bins, [*keys, "bin"])
        .groupBy(*target_bins.columns, value_col)
        .agg(F.count("*").alias("tally"))
        .withColumn("reached", F.col("below") + F.sum("tally").over(bin_window))
        .filter(F.col("reached") >= F.col("position"))
    )
    return candidates.groupBy(*keys, "count").agg(
        *(
            F.min(F.when(F.col("percentile") == name, F.col(value_col))).alias(name)
            for name in percentiles
        )
    )


def _find_target_bins(
    binned: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each percentile's position, its bin and the count of values in lower bins, per key."""
    key_window = Window.partitionBy(*keys)
    positions = [
        F.struct(
            F.lit(name).alias("percentile"),
            floor_div(F.col("count") * percent + 99, 100).alias("position"),
        )
        for name, percent in percentiles.items()
    ]
    return (
        binned.groupBy(*keys, "bin")
        .agg(F.count("*").alias("inside"))
        .withColumn(
            "below", F.sum("inside").over(key_window.orderBy("bin")) - F.col("inside")
        )
        .withColumn("count", F.sum("inside").over(key_window))
        .select("*", F.inline(F.array(*positions)))
        .filter((F.col("position") - F.col("below")).between(1, F.col("inside")))
        .drop("inside")
    )
