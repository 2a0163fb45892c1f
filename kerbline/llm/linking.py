"""Connect similar members within groups without materialising all pairs.

Each group is split into blocks of bounded size. The first pass compares each block with itself and
with the group's most central member, which handles large clusters of near duplicates in linear
time. The second pass compares only the *unmatched* members, those not yet connected to the centre,
against the other blocks. Each unit of comparison (a *tile*: one block or a pair of blocks) returns
a spanning forest, so it never emits more edges than it has rows, yet every similar pair in a group
ends up connected.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.plans.scratch import materialise

# Maps a tile's payloads to a square boolean matrix marking the similar pairs.
SimilarityFn = Callable[[pa.Array], np.ndarray]

# Filters the ``(group, node)`` rows of complete groups to those that may match another member.
CandidateFilter = Callable[[DataFrame], DataFrame]

_BLOCK_BYTES = 4 << 20

# Above this many unmatched blocks, prefiltering costs less than the comparisons it may avoid.
_PREFILTER_BLOCK_THRESHOLD = 4


def find_spanning_edges(
    members: DataFrame,
    similar: SimilarityFn,
    block_rows: int,
    prefilter: CandidateFilter = lambda nodes: nodes,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all similar pairs within groups.

    ``members`` has long ``group`` and ``node`` columns, which form a unique key, a ``centrality``
    and the string or binary ``payload`` that ``similar`` compares.
    """

    def count_blocks(condition: Column) -> Column:
        blocks_by_bytes = F.sum(F.when(condition, F.col("bytes"))) / _BLOCK_BYTES
        return F.ceil(
            F.greatest(F.count_if(condition) / block_rows, blocks_by_bytes, F.lit(1))
        )

    members = materialise(members.withColumn("bytes", F.octet_length("payload")))
    centre = F.max_by("node", F.struct("centrality", -F.col("node"))).alias("centre")
    groups = members.groupBy("group").agg(
        count_blocks(F.lit(True)).alias("blocks"), centre
    )
    large_groups = materialise(groups.filter("blocks > 1"))

    is_centre = F.col("node").eqNullSafe(F.col("centre"))
    own_block = F.array(F.zeroifnull(_assign_block("blocks")))
    tiles = F.when(is_centre, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        own_block
    )
    edges = _forests(
        members.join(large_groups, "group", "left"), tiles, is_centre, similar
    )

    is_unmatched = ~is_centre & ~F.col("root").eqNullSafe(F.col("centre"))

    def find_unresolved_groups(df: DataFrame) -> DataFrame:
        group_stats = df.groupBy("group").agg(
            F.bool_or(is_unmatched).alias("has_strays"),
            count_blocks(is_unmatched).alias("stray_blocks"),
            count_blocks(~is_unmatched).alias("settled_blocks"),
        )
        return materialise(group_stats.filter("has_strays"))

    if not large_groups.isEmpty():
        members_with_roots = members.join(large_groups, "group").join(
            edges, ["group", "node"], "left"
        )
        unresolved_groups = find_unresolved_groups(members_with_roots)
        if not (
            costly_groups := unresolved_groups.filter(
                F.col("stray_blocks") > _PREFILTER_BLOCK_THRESHOLD
            )
        ).isEmpty():
            candidates = materialise(
                members.join(costly_groups, "group").select("group", "node")
            )
            pruned_nodes = materialise(candidates.subtract(prefilter(candidates)))
            members_with_roots = members_with_roots.join(
                pruned_nodes, ["group", "node"], "left_anti"
            )
            unresolved_groups = find_unresolved_groups(members_with_roots)
        remaining_members = members_with_roots.join(unresolved_groups, "group")
        edges = edges.union(
            _forests(
                remaining_members,
                _unmatched_block_pairs(is_unmatched),
                is_centre,
                similar,
            )
        )
    return edges.select(F.col("node").alias("a"), F.col("root").alias("b"))


def _assign_block(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count))


def _unmatched_block_pairs(is_unmatched: Column) -> Column:
    """Return a row's tile ids. Unmatched blocks are numbered first and paired with every later block."""
    n_unmatched_blocks = F.col("stray_blocks")
    n_blocks = F.col("stray_blocks") + F.col("settled_blocks")
    matched_block = n_unmatched_blocks + _assign_block("settled_blocks")
    own_block = F.when(is_unmatched, _assign_block("stray_blocks")).otherwise(
        matched_block
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(is_unmatched, n_blocks).otherwise(n_unmatched_blocks) - 1
    )
    return F.transform(
        F.filter(other_blocks, lambda other: other != own_block),
        lambda other: F.least(own_block, other) * n_blocks
        + F.greatest(own_block, other),
    )


def _forests(
    members: DataFrame, tiles: Column, is_centre: Column, similar: SimilarityFn
) -> DataFrame:
    """Return each tile's spanning forest as ``node`` to ``root`` edges, preferring the centre as root."""
    exploded_df = members.select(
        "group",
        F.explode(tiles).alias("tile"),
        is_centre.alias("is_centre"),
        "node",
        "payload",
    )
    sorted_df = exploded_df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", F.desc("is_centre"), "node"
    )
    return materialise(
        sorted_df.mapInArrow(
            partial(_link_block_pairs, similar), "group long, node long, root long"
        )
    )


def _link_block_pairs(
    similar: SimilarityFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_tile_slices() -> Iterator[tuple[tuple[int, int], np.ndarray, pa.Array]]:
        for batch in filter(len, batches):
            groups, tiles, nodes = (
                batch[name].to_numpy() for name in ("group", "tile", "node")
            )
            boundaries = (
                np.flatnonzero((groups[1:] != groups[:-1]) | (tiles[1:] != tiles[:-1]))
                + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield (groups[start], tiles[start]), nodes[start:end], batch["payload"][
                    start:end
                ]

    def iter_forests() -> Iterator[np.ndarray]:
        for (group, _), tile_slices in groupby(iter_tile_slices(), itemgetter(0)):
            _, nodes, payloads = zip(*tile_slices)
            nodes = np.concatenate(nodes)
            roots = nodes[_find_component_roots(similar(pa.concat_arrays(payloads)))]
            yield np.stack([np.full_like(nodes, group), nodes, roots])[
                :, nodes != roots
            ]

    for forest_batch in batched(iter_forests(), 256):
        yield pa.record_batch(list(np.hstack(forest_batch)), ["group", "node", "root"])


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
