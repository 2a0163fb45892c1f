"""A pure Spark SQL Bloom filter for pre-filtering the large side of a join before the shuffle.

The filter is a table of 64-bit words, and each key sets a few bits in a single word. Only non-zero
words are stored, so the table has at most ``num_words`` rows regardless of the number of keys, and
can always be broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY = 4


def with_bloom_match(
    df: DataFrame, column: str, keys: DataFrame, num_words: int = 1 << 21
) -> DataFrame:
    """Add ``may_match``, which is false only if ``column`` is not in the single-column ``keys``.

    Both columns must have the same type, and nulls never match. At the default size (at most 32 MB
    of raw values), ten million keys give a false positive rate of about 1%.
    """
    word_index = F.shiftrightunsigned("_hash", 6 * _BITS_PER_KEY) % num_words
    bit_positions = (
        f"int(shiftright(_hash, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    hashed_keys = keys.select(F.xxhash64(keys[0]).alias("_hash"))
    bitmap = hashed_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_set")
    )
    all_bits_set = F.col("_set").bitwiseAND(mask).eqNullSafe(mask)
    return (
        df.withColumn("_hash", F.xxhash64(column))
        .join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
        .withColumn("may_match", F.col(column).isNotNull() & all_bits_set)
        .drop("_hash", "_word", "_set")
    )
