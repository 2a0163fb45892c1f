"""Exact top-k inner product search, in tiles that pair a query block with a corpus shard."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kerbline.llm.words import to_list_array
from kerbline.plans.scratch import materialise

_INT64_INFO = np.iinfo(np.int64)
_MAX_EXACT_DOUBLE_INT = 2.0**53
_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TilingSettings:
    """Approximate query and corpus rows per tile, and the number of top-k lists per merge."""

    query_rows: int = 8192
    shard_rows: int = 8192
    fan_in: int = 32


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def find_top_k_matches(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    tiling: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Find each query's top ``k`` corpus vectors by inner product, excluding the query's own id.

    Both tables have a long ``vec_id`` and a ``vector`` of integers; other columns are ignored.
    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id.
    Neither side is broadcast or loaded in full by a task, so both can be arbitrarily large.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Scores
    are exact and clamped to the int64 range. Queries are deduplicated, but duplicate corpus vectors
    can each appear in the result. If either side is empty, the result is empty.
    """
    if k < 1 or tiling.fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    queries = materialise(_filter_valid_vectors(queries).distinct())
    corpus = materialise(_filter_valid_vectors(corpus))
    num_blocks = max(math.ceil(queries.count() / tiling.query_rows), 1)
    num_shards = max(math.ceil(corpus.count() / tiling.shard_rows), 1)
    query_tiles = _group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    shard_tiles = _group_by_tile(corpus, "shard", num_shards, "block", num_blocks)
    top_k_lists = query_tiles.cogroup(shard_tiles).applyInArrow(
        lambda query_block, shard: _search_tile(query_block, shard, k),
        "query_id long, fingerprint long, part long, best array<struct<loss: long, vec_id: long>>",
    )
    merged_top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while num_shards > 1:
        parent_part = F.expr(f"part div {tiling.fan_in}").alias("part")
        top_k_lists = top_k_lists.groupBy("query_id", "fingerprint", parent_part).agg(
            merged_top_k
        )
        num_shards = math.ceil(num_shards / tiling.fan_in)
    return top_k_lists.select(
        "query_id", F.posexplode("best").alias("place", "match")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "match.vec_id",
        F.bitwise_not("match.loss").alias("score"),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.filter(F.col("vec_id").isNotNull() & ~F.exists("vector", F.isnull))


def _group_by_tile(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Hash-partition the rows and replicate them for every partition of the other side."""
    partitioned = df.withColumn("fingerprint", F.xxhash64("vec_id", "vector"))
    partitioned = partitioned.withColumn(
        partition_col, F.pmod("fingerprint", F.lit(num_partitions))
    )
    replica_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1)))
    return partitioned.withColumn(replica_col, replica_ids).groupBy("block", "shard")


def _search_tile(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top-k matches in one shard. ``loss`` is ``~score``, so lower is better."""
    shard = shard.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    shard_ids = shard["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["vector"])
    shard_matrix = _to_matrix(shard["vector"])
    width = min(query_matrix.shape[1], shard_matrix.shape[1])
    matmul = _make_exact_matmul(query_matrix[:, :width], shard_matrix[:, :width])
    hits = [np.zeros((3, 0), np.int64)]
    batch_size = _SCORES_PER_BATCH // max(len(shard_ids), 1) + 1
    for start in range(0, len(query_matrix) if len(shard_ids) else 0, batch_size):
        batch_slice = slice(start, start + batch_size)
        scores = matmul(batch_slice)
        rows, columns = np.nonzero(
            _top_k_mask(scores, query_ids[batch_slice, None] != shard_ids, k)
        )
        hits.append(
            np.stack([shard_ids[columns], ~scores[rows, columns], start + rows])
        )
    hits = np.hstack(hits)
    vec_ids, losses, query_indices = hits[:, np.lexsort(hits)]
    matches = pa.StructArray.from_arrays([losses, vec_ids], ["loss", "vec_id"])
    top_k = to_list_array(
        matches, np.bincount(query_indices, minlength=len(query_matrix))
    )
    columns = [queries["vec_id"], queries["fingerprint"], queries["shard"], top_k]
    return pa.table(columns, ["query_id", "fingerprint", "part", "best"])


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _make_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> Callable[[slice], np.ndarray]:
    """Return a matmul that uses doubles if no sum can be rounded, and Python integers otherwise."""
    left_float = left.astype(float)
    right_float = right.T.astype(float)
    score_bound = np.abs(left_float).sum(axis=1).max(initial=0) * np.abs(
        right_float
    ).max(initial=0)
    if score_bound < _MAX_EXACT_DOUBLE_INT:
        return lambda rows: (left_float[rows] @ right_float).astype(np.int64)
    left, right = left.astype(object), right.T.astype(object)
    return lambda rows: np.clip(
        left[rows] @ right, _INT64_INFO.min, _INT64_INFO.max
    ).astype(np.int64)


def _top_k_mask(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Mark each row's ``k`` highest allowed scores by partial selection. Ties go to the leftmost."""
    kth_index = max(scores.shape[1] - k, 0)
    threshold = np.partition(
        np.where(allowed, scores, _INT64_INFO.min), kth_index, axis=1
    )[:, [kth_index]]
    above = (scores > threshold) & allowed
    tied = (scores == threshold) & allowed
    return above | tied & (
        np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True)
    )
