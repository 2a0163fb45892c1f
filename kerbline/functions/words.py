"""Whitespace tokenisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters other than Unicode White_Space and the separator controls U+001C to U+001F.
WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def words(text: Column | str) -> Column:
    """Split text into non-empty words, preserving order, case and punctuation."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
