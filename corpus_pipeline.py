"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared
directory and read back, so losing an executor recomputes at most part of one stage. Columns outside
the document schema are dropped, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.decontamination import drop_contaminated
from kerbline.llm.language_id import filter_by_language_score, train_identifier
from kerbline.llm.mixing import mix_documents
from kerbline.llm.near_duplicates import drop_near_duplicates
from kerbline.llm.queries import NUM_SHARDS, TRAINING_MIX_CONFIG
from kerbline.llm.sharding import shard_documents
from kerbline.plans.scratch import create_scratch_dir, short_lived_scratch
from kerbline.sources.dataset import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Low enough to keep bilingual documents, where each language gets about half the probability.
MIN_LANGUAGE_SCORE = 0.35


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Rows with a null ``lang`` are excluded from training but still scored. Duplicates are kept.
    """
    docs = docs.select(COLUMNS)
    return filter_by_language_score(docs, train_identifier(docs), MIN_LANGUAGE_SCORE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each cluster of documents that share 80% of their five-word shingles.

    Identical rows are reduced to one. Documents without words are not clustered and are kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their text covered by word 13-grams from the benchmark.

    All other rows are kept, including duplicates and rows with nulls.
    """
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return drop_contaminated(docs.select(COLUMNS), benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so each source, including null, reaches its target weight."""
    return mix_documents(docs.select(COLUMNS), TRAINING_MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` by language, source and length, and a ``slot`` unique within the shard."""
    dimensions = ["lang", "source", F.log1p(F.octet_length("text"))]
    return shard_documents(docs.select(COLUMNS), dimensions, shards=NUM_SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        output_dir = create_scratch_dir(spark, name)
        with short_lived_scratch():
            stage(spark, docs, sf_dir).write.mode("append").parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs
