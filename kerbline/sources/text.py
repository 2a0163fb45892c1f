"""Read text files."""

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text into a ``line`` column. ``path`` may be a file, directory or glob."""
    return spark.read.text(path).toDF("line")
