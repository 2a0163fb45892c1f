"""Word queries over the documents table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import rows
from kerbline.sources.dataset import read_table_balanced
from kerbline.text import words


def flat_map_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each document into one row per word, with the document id."""
    return rows.flat_map_tokens(
        read_table_balanced(spark, data_dir, "documents"), "text"
    )


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up more than 0.1% of all tokens, with approximate counts."""
    return words.find_frequent_words(
        read_table_balanced(spark, data_dir, "documents"), "text"
    )
