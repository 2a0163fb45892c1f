"""Optimiser workarounds for cases where the default query plan is too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters reuse instead of recomputing.

    Predicate pushdown inlines a projected expression into every filter that references it. Spark
    cannot inline generator output, so exploding a single-element array acts as a barrier.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode_outer(F.array(name)))


def repartition_for_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that all downstream branches reuse the same shuffle.

    Spark reuses an exchange only when the plans below it are identical, so branch-specific filters
    and projections are prevented from being pushed down.
    """
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    repartitioned = df.select(*keys, non_key_struct.alias("_others")).repartition(*keys)
    return with_column_no_pushdown(repartitioned, "_others", F.col("_others")).select(
        *keys, "_others.*"
    )
