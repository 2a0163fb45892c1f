"""Group near-duplicate documents by MinHash.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH band and have
similar signatures form candidate clusters. Only the texts in those clusters are read again, to
verify edges on the full shingle sets. The connected components of the verified edges are the groups.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm import minhash
from kerbline.llm.documents import ROW_KEY_BYTES, join_documents, row_key
from kerbline.llm.linking import find_spanning_edges
from kerbline.llm.minhash import MinHashSettings
from kerbline.llm.stars import find_connected_components
from kerbline.llm.words import to_binary_array, to_list_array, slice_batches
from kerbline.operators.joins import join_null_safe
from kerbline.plans.scratch import materialise
from kerbline.plans.sizing import broadcast_if_small

_BATCH_TEXT_BYTES = 1 << 19
_SIGNATURES_PER_TEXT = 4


def group_near_duplicates(
    docs: DataFrame,
    likeness: MinHashSettings = MinHashSettings(),
    block_rows: int = 256,
) -> DataFrame:
    """Assign each row to its connected component of near-duplicate texts.

    Returns ``row_key``, ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and
    ``leader_key`` (the row key of the group's representative). Texts are tokenised on whitespace,
    with A to Z lowercased. A task compares two blocks of about ``block_rows`` texts at a time;
    this setting affects only performance.

    A text with too few words is a single shingle. A null or blank text has no shingles and matches
    nothing. Duplicate rows and rows that share an id are each matched on their own text. A row with
    a null id is the representative only if all ids in its group are null, and ``component_id`` is
    then null. Other columns only break ties for the representative. Empty input gives empty output.
    """
    texts = docs.select(row_key(docs).alias("row_key"), "doc_id", "text")
    sketches = texts.mapInArrow(
        partial(_compute_sketches, likeness),
        f"{texts.drop('text').schema.toDDL()}, "
        "n_shingles long, set_key binary, signature binary, buckets array<long>",
    )
    sketches = materialise(sketches.withColumn("row", F.monotonically_increasing_id()))
    non_empty = sketches.filter("n_shingles > 0").withColumnRenamed("row", "node")
    canonical_nodes = materialise(
        non_empty.groupBy("set_key").agg(F.min("node").alias("node"))
    )

    bucket_members = materialise(
        _find_candidate_buckets(non_empty).join(canonical_nodes, "node", "left_semi")
    )
    centralities = bucket_members.groupBy("node").agg(
        F.sum("company").alias("centrality")
    )
    candidate_nodes = materialise(
        non_empty.drop("doc_id", "set_key", "buckets").join(centralities, "node")
    )
    prefilter = partial(_filter_by_shared_shingles, texts, candidate_nodes, likeness)
    candidate_edges = find_spanning_edges(
        bucket_members.join(candidate_nodes, "node").select(
            "group", "node", "centrality", F.col("signature").alias("payload")
        ),
        partial(minhash.signatures_agree, likeness.least_agreement),
        block_rows * _SIGNATURES_PER_TEXT,
        prefilter,
    )
    clustered = candidate_nodes.join(
        find_connected_components(candidate_edges).toDF("node", "group"), "node"
    )
    verified_edges = find_spanning_edges(
        _join_texts(clustered.select("row_key", "group", "node", "centrality"), texts),
        partial(minhash.sets_agree, likeness),
        block_rows,
        prefilter,
    )
    return _with_representatives(
        sketches.join(canonical_nodes, "set_key", "left"),
        find_connected_components(verified_edges),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep only the representative row of each ``group_near_duplicates`` group, unchanged."""
    groups = group_near_duplicates(docs, likeness)
    representative_keys = groups.select(F.col("leader_key").alias("row_key")).distinct()
    return join_documents(representative_keys, docs).select("document.*")


def _compute_sketches(
    likeness: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _BATCH_TEXT_BYTES):
        shingle_sets = minhash.build_shingle_sets(batch["text"], likeness.shingle_words)
        signatures = minhash.compute_signatures(shingle_sets, likeness)
        ones = np.ones(len(shingle_sets), int)
        columns = {
            "row_key": batch["row_key"],
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "set_key": [sha256(shingles).digest()[:16] for shingles in shingle_sets],
            "signature": to_binary_array(
                signatures.T.astype(np.uint8), ones * likeness.hashes
            ),
            "buckets": to_list_array(
                minhash.compute_band_keys(signatures, likeness).ravel(),
                ones * likeness.bands,
            ),
        }
        yield pa.record_batch(columns)


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node LSH buckets, merging buckets with identical members."""
    memberships = nodes.select("node", F.explode("buckets").alias("group"))
    buckets = memberships.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    groups = (
        buckets.filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"), F.sum("size").alias("company"))
        .select("group", "company")
    )
    return memberships.join(
        broadcast_if_small(materialise(groups), row_bytes=64), "group"
    )


def _join_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each node's ``row_key`` with its text, in a ``payload`` column."""
    node_lookup = broadcast_if_small(
        materialise(nodes), ROW_KEY_BYTES + 8 * len(nodes.columns)
    )
    payloads = texts.select("row_key", F.col("text").alias("payload"))
    return payloads.join(node_lookup, "row_key").drop("row_key").distinct()


def _filter_by_shared_shingles(
    texts: DataFrame, suspects: DataFrame, likeness: MinHashSettings, members: DataFrame
) -> DataFrame:
    """Prune texts that only share boilerplate, in linear time and with no false negatives.

    A shingle unique to one member adds to every union and to no intersection. This applies to both
    texts of a pair, and the other text has at least the group's minimum number of unique shingles,
    which gives an upper bound on the Jaccard similarity.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "payload", _BATCH_TEXT_BYTES):
            shingle_sets = minhash.build_shingle_sets(
                batch["payload"], likeness.shingle_words
            )
            nodes = np.repeat(
                batch["node"].to_numpy(), [len(shingles) for shingles in shingle_sets]
            )
            yield pa.record_batch(
                {"node": nodes, "shingle": np.concatenate(shingle_sets).view(np.int64)}
            )

    member_nodes = suspects.join(members, "node", "left_semi")
    unique_counts = (
        _join_texts(member_nodes.select("row_key", "node"), texts)
        .mapInArrow(explode_shingles, "node long, shingle long")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .groupBy("node")
        .agg(F.count_if(F.col("holders") == 1).alias("private"))
    )
    shingle_counts = (
        member_nodes.select("node", "n_shingles")
        .join(unique_counts, "node", "left")
        .fillna(0, "private")
    )
    shingle_counts = materialise(members.join(shingle_counts, "node"))
    min_unique_counts = shingle_counts.groupBy("group").agg(
        F.min("private").alias("fewest")
    )
    max_similarity = (F.col("n_shingles") - F.col("private")) / (
        F.col("n_shingles") + F.col("fewest")
    )
    candidates = join_null_safe(shingle_counts, min_unique_counts, ["group"]).filter(
        max_similarity >= likeness.similarity
    )
    return candidates.select("group", "node")


def _with_representatives(df: DataFrame, components: DataFrame) -> DataFrame:
    df = df.select(
        "row_key", "doc_id", "n_shingles", F.coalesce("node", "row").alias("node")
    )
    df = df.join(components, "node", "left")
    df = materialise(df.withColumn("component", F.coalesce("component", "node")))
    representative = F.min(
        F.struct(F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "row_key")
    )
    representatives = materialise(
        df.groupBy("component").agg(representative.alias("leader"))
    )
    return df.join(representatives, "component").select(
        "row_key",
        "doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        F.col("leader.row_key").alias("leader_key"),
    )
