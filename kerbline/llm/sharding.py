"""Split a corpus into shards of equal byte size with a k-d tree, using only Spark SQL.

Each shard is a bounding box over the documents' metadata, so a reader that filters on a length
range or a language can skip most shards. All nodes at the same depth are split together. A node is
identified by the first ``shard`` in its subtree, and ``leaves`` holds its target number of leaves.
"""

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampType

from kerbline.llm.documents import join_documents, row_key, uniform
from kerbline.llm.prefix_sums import with_exclusive_prefix_sum
from kerbline.plans.scratch import materialise

_HISTOGRAM_BINS = 4096
_MIN_DOUBLE = -sys.float_info.max

# Within a node, rows are ordered by a three-part sort key, stored in the ``position`` column.
_SORT_KEY_PARTS = _COORDINATE, _TEXT, _ID = range(3)

# How far a split may deviate from the median, as a fraction of a shard's bytes. The first tolerance
# saves a pass over the rows; the second keeps identical texts on the same side.
_PRECISION, _LEEWAY = 0.001, 0.01


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int | None = None,
    target_bytes: int | None = None,
    keep: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns of every row with its ``size``, ``shard`` and ``slot``.

    ``size`` is the text's length in UTF-8 bytes plus 1. Nodes are split at the weighted median of
    their widest dimension, relative to its range in the whole table, until the leaves reach
    ``target_bytes`` or there are ``shards`` of them. The two sides of a split never overlap, even
    with outliers. Slots are numbered consecutively from 0 in pseudorandom order.

    Numeric and timestamp dimensions are ordered by value, all others by hash; null and non-finite
    values sort first. Ties are broken by a hash of the text, so identical texts at the same point
    stay together, unless they are large enough to skew a shard, in which case they are split by id.
    Rows with the same id and text share a shard but get distinct slots. A null text has size 1.
    With few or very large documents some shards stay empty, and an empty table gives an empty
    result. Other columns are ignored.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give either shards or target_bytes, as a positive number")
    if not dimensions:
        raise ValueError("give at least one dimension")
    dim_cols = [F.col(dim) if isinstance(dim, str) else dim for dim in dimensions]
    points = docs.select(
        F.struct(*keep).alias("kept"),
        (F.zeroifnull(F.octet_length("text")).cast("long") + 1).alias("size"),
        F.array(
            *map(_finite_coordinate, dim_cols, docs.select(*dim_cols).schema)
        ).alias("point"),
        uniform("text").alias("text_lot"),
        uniform("doc_id").alias("id_lot"),
        F.lit(0).alias("shard"),
    )
    points = materialise(points)
    axes = range(len(dimensions))
    total_bytes, *widths = points.agg(
        F.zeroifnull(F.sum("size")), *map(_axis_width, axes)
    ).first()
    shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
    points = points.withColumn("leaves", F.lit(shards))
    for _ in range((shards - 1).bit_length()):
        points = _split_nodes(points, widths, shard_bytes=total_bytes / shards)

    row_hash = F.xxhash64("text_lot", "id_lot")
    buckets = {"coarse": F.shiftright(row_hash, 56), "fine": F.shiftright(row_hash, 48)}
    points = materialise(points.drop("point", "leaves").withColumns(buckets))
    order_by = [row_hash, F.col("kept").cast("string")]
    slots = with_exclusive_prefix_sum(
        points, "slot", F.lit(1), ["shard"], list(buckets), order_by
    )
    return slots.select("kept.*", "size", "shard", "slot")


def shard_documents(
    docs: DataFrame, dimensions: Sequence[Column | str], **size_options: int
) -> DataFrame:
    """Add ``shard`` and ``slot`` from ``assign_shards`` to each row, replacing existing ones."""
    assignments = assign_shards(
        docs, dimensions, keep=[row_key(docs).alias("row_key")], **size_options
    )
    other_columns = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    columns = [F.col("document")[name].alias(name) for name in other_columns]
    return join_documents(assignments, docs).select(*columns, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one directory per shard to a new path. Reading its files by name gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _finite_coordinate(dimension: Column, field: StructField) -> Column:
    if not isinstance(field.dataType, NumericType | TimestampType):
        return F.when(dimension.isNotNull(), uniform(dimension))
    value = dimension.cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _axis_width(axis: int) -> Column:
    return F.zeroifnull(F.max(F.col("point")[axis]) - F.min(F.col("point")[axis]))


def _axis_value(axis: Column | int) -> Column:
    return F.coalesce(F.col("point")[axis], F.lit(_MIN_DOUBLE))


def _split_nodes(
    points: DataFrame, root_widths: list[float], shard_bytes: float
) -> DataFrame:
    """Assign every point to a child of its node. Points already in a leaf stay there."""
    axis_stats = [
        F.struct(
            (_axis_width(axis) / (root_width or 1)).alias("relative"),
            F.lit(-axis).alias("preference"),
            F.array(F.min(_axis_value(axis)), F.min("text_lot"), F.min("id_lot")).alias(
                "low"
            ),
            F.array(F.max(_axis_value(axis)), F.max("text_lot"), F.max("id_lot")).alias(
                "high"
            ),
        )
        for axis, root_width in enumerate(root_widths)
    ]
    left_leaves = F.shiftright("leaves", 1)
    nodes = points.groupBy("shard", "leaves").agg(
        F.array_max(F.array(*axis_stats)).alias("side"), F.sum("size").alias("weight")
    )
    left_target_bytes = (F.col("weight") / F.col("leaves") * left_leaves).alias(
        "wanted"
    )
    nodes = materialise(nodes.select("shard", "side.*", "weight", left_target_bytes))

    sort_key = F.array(_axis_value(-F.col("preference")), "text_lot", "id_lot")
    keyed_points = points.join(nodes.select("shard", "preference"), "shard")
    keyed_points = (
        materialise(keyed_points).withColumn("position", sort_key).drop("preference")
    )
    medians = _find_weighted_medians(
        keyed_points, nodes.drop("relative", "preference"), shard_bytes
    )

    # Assign the entire range containing the median to the child that needs more of its bytes.
    goes_left = F.when(
        F.col("wanted") * 2 >= F.col("weight"), F.col("position") <= F.col("high")
    ).otherwise(F.col("position") < F.col("low"))
    child_columns = {
        "shard": F.col("shard") + F.when(goes_left, 0).otherwise(left_leaves),
        "leaves": F.when(goes_left, left_leaves).otherwise(
            F.col("leaves") - left_leaves
        ),
    }
    return (
        keyed_points.join(medians, "shard")
        .withColumns(child_columns)
        .select(points.columns)
    )


def _find_weighted_medians(
    points: DataFrame, ranges: DataFrame, shard_bytes: float
) -> DataFrame:
    """Narrow each node's sort key range until one of its bounds is an acceptable split point.

    A range runs from ``low`` to ``high`` and holds ``weight`` bytes, of which ``wanted`` lie
    below the median. Two passes usually suffice, and rows are never sorted.
    """
    error = F.least("wanted", F.col("weight") - F.col("wanted"))
    tolerance = (
        F.when(_first_differing_key_part() == _ID, _LEEWAY).otherwise(_PRECISION)
        * shard_bytes
    )
    needs_narrowing = (error > tolerance) & (F.col("low") != F.col("high"))
    while not ranges.filter(needs_narrowing).isEmpty():
        ranges = materialise(
            _narrow_ranges(points, ranges.withColumn("is_open", needs_narrowing))
        )
    return ranges


def _first_differing_key_part() -> Column:
    """Return the index of the first sort key part that can differ between rows in a range."""
    low, high = F.col("low"), F.col("high")
    tiebreaker = F.when(low[_TEXT] < high[_TEXT], _TEXT).otherwise(_ID)
    return F.when(low[_COORDINATE] < high[_COORDINATE], _COORDINATE).otherwise(
        tiebreaker
    )


def _narrow_ranges(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """Replace each range flagged ``is_open`` with the histogram bin that contains its median."""
    sort_key = F.col("position")
    low = F.col("low")
    high = F.col("high")
    part = _first_differing_key_part()
    # Halve to avoid overflow. The maximum gets its own bin, so every pass makes progress.
    fraction = F.try_divide(
        sort_key[part] / 2 - low[part] / 2, high[part] / 2 - low[part] / 2
    )
    bin_index = F.when(sort_key[part] == high[part], _HISTOGRAM_BINS).otherwise(
        F.floor(fraction * (_HISTOGRAM_BINS - 1))
    )
    in_range = [sort_key[i].between(low[i], high[i]) for i in _SORT_KEY_PARTS]
    histograms = (
        points.join(ranges, "shard")
        .filter(in_range[_COORDINATE] & in_range[_TEXT] & in_range[_ID])
        .groupBy("shard", "wanted", F.when(F.col("is_open"), bin_index))
        .agg(
            F.array(*(F.min(sort_key[i]) for i in _SORT_KEY_PARTS)).alias("low"),
            F.array(*(F.max(sort_key[i]) for i in _SORT_KEY_PARTS)).alias("high"),
            F.sum("size").alias("weight"),
        )
        .groupBy("shard", "wanted")
        .agg(
            F.sort_array(F.collect_list(F.struct("low", "high", "weight"))).alias(
                "cells"
            )
        )
    )

    def advance_bin(acc: Column, next_bin: Column) -> Column:
        advanced = next_bin.withField("wanted", acc["wanted"] - acc["weight"])
        return F.when(acc["wanted"] >= acc["weight"], advanced).otherwise(acc)

    first_bin = F.col("cells")[0].withField("wanted", F.col("wanted"))
    median_bin = F.aggregate(
        F.slice("cells", 2, _HISTOGRAM_BINS), first_bin, advance_bin
    )
    return histograms.select("shard", F.inline(F.array(median_bin)))
