"""Stateless row-level operators. They need no shuffle and support streaming DataFrames."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.words import words


def map_columns(
    df: DataFrame, columns: Sequence[str], func: Callable[..., Column], **kwargs
) -> DataFrame:
    """Replace each of the given columns with ``func(column, **kwargs)``."""
    return df.withColumns({name: func(F.col(name), **kwargs) for name in columns})


def flat_map_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one row per token, replacing it with a ``word`` column."""
    return df.withColumn("word", F.explode(words(text_col))).drop(text_col)


def key_by(df: DataFrame, key: Column, value: Column | None = None) -> DataFrame:
    """Return ``key`` and ``value`` columns. The value defaults to a struct of the whole row."""
    value = F.struct(*df.columns) if value is None else value
    return df.select(key.alias("key"), value.alias("value"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    if not dfs:
        raise ValueError("there must be at least one collection to merge")
    return reduce(DataFrame.unionByName, dfs)
