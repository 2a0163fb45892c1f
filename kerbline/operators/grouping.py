"""Per-key aggregations. Each performs a map-side combine before the shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.rows import union_all

Combiner = Callable[[Column], Column]


def combine_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, combiner: Combiner = F.sum
) -> DataFrame:
    """Aggregate each key's values into ``total``, with the non-null count as ``value_count``."""
    return df.groupBy(*keys).agg(
        combiner(F.col(value_col)).alias("total"),
        F.count(value_col).alias("value_count"),
    )


def combine_globally(
    df: DataFrame, value_col: str, combiner: Combiner = F.sum
) -> DataFrame:
    """Aggregate all values into a single ``total``. An empty input returns no rows."""
    combined = df.agg(
        combiner(F.col(value_col)).alias("total"), F.count("*").alias("rows")
    )
    return combined.filter(F.col("rows") > 0).select("total")


def avg_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the mean value per key as ``avg_<value_col>``."""
    return df.groupBy(*keys).agg(F.avg(value_col).alias(f"avg_{value_col}"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    non_key_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*non_key_cols), F.struct(*order_by)).alias("last")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "last.*").select(df.columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``rank``.

    For ``n`` up to Spark's window group limit, 1,000 by default, each task shuffles only its local
    top rows per key, so a hot key is never fully sorted in a single task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def group_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str = "values",
    chunks: int = 1,
) -> DataFrame:
    """Collect a sorted array per key, keeping duplicates and nulls. See ``cogroup_by_key``."""
    return cogroup_by_key({output_col: df}, keys, value_col, chunks)


def cogroup_by_key(
    inputs: Mapping[str, DataFrame],
    keys: Sequence[str],
    value_col: str,
    chunks: int = 1,
) -> DataFrame:
    """Collect one sorted array per key from each named input; empty if the input lacks the key.

    Duplicate values are first aggregated into counts and only expanded in the final row. Each array
    must still fit in a row. For larger keys, set ``chunks`` to split each key into up to that many
    rows, numbered by ``chunk``. Equal values always go to the same chunk.
    """
    tagged_dfs = [
        df.select(*keys, F.col(value_col).alias("value"), F.lit(name).alias("input"))
        for name, df in inputs.items()
    ]
    value_counts = union_all(*tagged_dfs).groupBy(*keys, "input", "value").count()
    chunk_cols = (
        [F.pmod(F.hash("value"), F.lit(chunks)).alias("chunk")] if chunks > 1 else []
    )

    def collect_values(input_name: str) -> Column:
        value_count = F.when(F.col("input") == input_name, F.struct("value", "count"))
        runs = F.transform(
            F.sort_array(F.collect_list(value_count)),
            lambda entry: F.array_repeat(entry["value"], entry["count"].cast("int")),
        )
        return F.flatten(runs).alias(input_name)

    return value_counts.groupBy(*keys, *chunk_cols).agg(*map(collect_values, inputs))
