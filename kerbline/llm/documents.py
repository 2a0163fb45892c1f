"""Shared column expressions for document tables, and helpers to join results back to full rows."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Estimated size of a row key in a broadcast table, including overhead.
ROW_KEY_BYTES = 96


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case only A to Z, using Spark's much faster ``lower`` for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def uniform(*cols: Column | str) -> Column:
    """Return a hash-based pseudorandom number in [0, 1), deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def row_key(docs: DataFrame) -> Column:
    """Return a string key shared only by duplicate rows. It is never null, even if the id is."""
    non_text_cols = [
        F.col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    return F.concat_ws(
        ":", "doc_id", F.xxhash64(F.to_json(F.struct(*non_text_cols)), "text")
    )


def key_documents(docs: DataFrame) -> DataFrame:
    """Return ``row_key`` and the full row, nested in a ``document`` struct to avoid name clashes."""
    return docs.select(row_key(docs).alias("row_key"), F.struct("*").alias("document"))


def join_documents(decisions: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each decision to its ``document`` struct on ``row_key``.

    Operators work on narrow rows, so this is the only step that shuffles the texts. Documents are
    deduplicated first, starting map-side, so duplicates never fan out the decisions.
    """
    row_number = F.expr("row_number() over (partition by row_key order by row_key)")
    deduplicated_docs = (
        key_documents(docs)
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
        .drop("repeat")
    )
    return deduplicated_docs.join(decisions, "row_key")
