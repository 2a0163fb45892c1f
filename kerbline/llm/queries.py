"""Queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.decontamination import find_overlaps
from kerbline.llm.documents import text_or_empty
from kerbline.llm.language_id import train_identifier
from kerbline.llm.language_model import score_documents
from kerbline.llm.minhash import MinHashSettings
from kerbline.llm.mixing import MixConfig, plan_mix
from kerbline.llm.near_duplicates import group_near_duplicates
from kerbline.llm.quality import train_scorer
from kerbline.llm.search import quantise, find_top_k_matches
from kerbline.llm.secret_scan import GENERIC_RULES, BlobLedger
from kerbline.llm.sharding import assign_shards
from kerbline.plans.scratch import create_scratch_dir
from kerbline.sources.dataset import table_path
from kerbline.storage import Folder

TRAINING_MIX_CONFIG = MixConfig(weights=(3, 1, 2), scale=1.5, max_repeats=2)
NUM_SHARDS = 8


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test whether a document is in ``fold``, by the CRC32 of its id. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a hidden Markov model, holding out 1/7."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    scores = score_documents(docs, is_training=~_in_fold(2, 7))
    return scores.withColumn("is_training", ~F.col("is_training")).withColumnRenamed(
        "is_training", "held_out"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a byte-level recurrent network, holding out 1/5."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = _in_fold(0, 5)
    predicted = train_identifier(docs.filter(~held_out)).predict(F.col("text"))
    return docs.withColumn("predicted", predicted).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("predicted.lang").alias("lang_pred"),
        "predicted.score",
        "predicted.byte_share",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark, and which items it matches."""
    overlaps = find_overlaps(
        _read(spark, data_dir, "documents", "doc_id", "text"),
        _read(spark, data_dir, "benchmark", "item_id", "text"),
    )
    joined_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(joined_item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality, using only heuristic labels."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    scores = docs.select(
        "doc_id", train_scorer(docs).score(F.col("text")).alias("score")
    )
    return scores.withColumn("kept", F.col("score") >= 0.5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    groups = group_near_duplicates(
        docs, MinHashSettings(shingle_words=3, similarity=0.85)
    )
    is_representative = F.col("row_key") == F.col("leader_key")
    is_kept = F.coalesce(F.col("doc_id") == F.col("component_id"), is_representative)
    return groups.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, by quantised inner product."""
    embeddings = _read(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )
    return find_top_k_matches(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into eight byte-balanced shards by size, line length and bytes per character.

    All three dimensions are derived from the text, so identical texts map to one point in the tree.
    """
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    size = F.octet_length("text") + 1
    line_count = size - F.octet_length(F.replace("text", F.lit("\n")))
    dimensions = [F.log(size), F.log(size / line_count), size / (F.length("text") + 1)]
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    return assign_shards(
        docs, dimensions, shards=NUM_SHARDS, keep=["doc_id", checksum]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans of potential secrets in each document, starting from an empty ledger."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    ledger = BlobLedger(Folder(spark, create_scratch_dir(spark, "ledger")))
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return ledger.scan(_read(spark, data_dir, "documents", "doc_id", "text")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with up to two copies."""
    plan = plan_mix(
        _read(spark, data_dir, "documents", "doc_id", "text", "source"),
        TRAINING_MIX_CONFIG,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
