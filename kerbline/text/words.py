"""Word counts and word-level transformations for text files."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.rows import flat_map_tokens
from kerbline.operators.user_code import BundleProcessor, apply_with_lifecycle
from kerbline.plans.scratch import materialise
from kerbline.sinks.console import DEFAULT_CONSOLE_ROWS, print_rows
from kerbline.sources.text import read_lines

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total item count.
# Sixteen counters per potentially frequent word keep the error below a quarter of the threshold.
_COUNTERS_PER_FREQUENT_WORD = 16

# Per-task sketches are first merged into this many groups, so no single task receives them all.
_SKETCH_MERGE_PARTITIONS = 512


def count_words(df: DataFrame, column: str) -> DataFrame:
    """Count the ``occurrences`` of each ``word``, without normalising case, accents or punctuation."""
    return (
        flat_map_tokens(df, column)
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )


def run_word_count(
    spark: SparkSession, path: str, console_rows: int | None = DEFAULT_CONSOLE_ROWS
) -> DataFrame:
    """Count the words in the text files at ``path`` and print the top ``console_rows`` (all if None)."""
    counts = materialise(count_words(read_lines(spark, path), "line"))
    print_rows(
        counts.orderBy(F.desc("occurrences"), "word"), "Commonest words", console_rows
    )
    return counts


class UppercaseWordsProcessor(BundleProcessor):
    """Emits each word of each line in upper case. Subclass it to add custom lifecycle hooks."""

    def process(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = " ".join(batch["line"].to_pylist()).upper().split()
        yield pa.record_batch([pa.array(tokens, pa.string())], ["token"])


def uppercase_words(
    spark: SparkSession, path: str, processor: UppercaseWordsProcessor | None = None
) -> DataFrame:
    """Return one upper-case ``token`` per word in the files at ``path``, using ``processor`` if given."""
    lines = read_lines(spark, path)
    return apply_with_lifecycle(
        lines, processor or UppercaseWordsProcessor(), "token string"
    )


def find_frequent_words(
    df: DataFrame, column: str, inverse_support: int = 1000
) -> DataFrame:
    """Return the words with a frequency above ``1 / inverse_support``, with approximate counts.

    Each task builds a fixed-size sketch, so the vocabulary is never shuffled. The count error is
    less than a quarter of the threshold, and no word below half the threshold is reported.
    """
    num_counters = F.lit(_COUNTERS_PER_FREQUENT_WORD * inverse_support)
    top_k = F.lit(2 * inverse_support)
    sketch = F.call_function("approx_top_k_accumulate", F.col("word"), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_words = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        flat_map_tokens(df, column)
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("all_words"))
        .groupBy(F.lit("everything"))
        .agg(merged_sketch.alias("sketch"), F.sum("all_words").alias("all_words"))
        .select(F.inline(top_words), "all_words")
        .filter(F.col("count") > 0.75 * F.col("all_words") / inverse_support)
        .select(F.col("item").alias("word"), F.col("count").alias("occurrences"))
    )
