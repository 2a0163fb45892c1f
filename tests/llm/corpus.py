"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.sources.literals import create_literal_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row row_key score size shard slot node group blob spans words place copies target rank point "
    "kept document turn held_out n_words repeat path copy"
).split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, num_words: int, alphabet: str = "aeinorst") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(num_words)
    )


def tokenise(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_MAP))


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": None,
    }


EDGE_CASE_ROWS = [
    make_document(-1, None, None, None),
    make_document(-2, ""),
    make_document(-3, " \t\r\n\x0b\x0c"),
    make_document(-4, "12 34 !"),
    make_document(-5, "ÉTÉ été Été İ K k 😀\x00\x1f", "fr", "é"),
    make_document(-6, generate_text("long", 30_000), None),
    make_document(-7, generate_text("repeated", 20)),
    make_document(-7, generate_text("repeated", 20)),
    make_document(-7, generate_text("same id", 20)),
    make_document(None, generate_text("no id", 20), source=None),
]


def table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    docs_df = create_literal_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(3)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def write_data_dir(path: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)
