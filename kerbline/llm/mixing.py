"""Mix the sources of a corpus to target weights by systematic sampling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.documents import WORD_PATTERN, join_documents, row_key, text_or_empty
from kerbline.llm.prefix_sums import with_exclusive_prefix_sum
from kerbline.plans.scratch import materialise

# Expected copies use fixed point with this many fractional bits, so that their sums are exact.
_PART_BITS = 24
_CLASSES_PER_DOUBLING = 8
_RANDOM_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix, with sizes measured in words.

    ``weights`` maps sources to weights, defaulting to 0 for unlisted sources. It may also be a
    sequence, which is assigned round-robin to the sources in code-point order, nulls last. The total
    budget is ``scale`` times the corpus word count. Each source is capped at ``max_repeats`` times
    its own word count, and any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_repeats: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_repeats) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    Also returns ``row_key``, ``doc_id``, ``source``, ``size`` (whitespace-delimited word count),
    ``source_size`` and the source's ``target``. Within a source, each document has an expected
    ``target / source_size`` copies. These are accumulated from a single random offset, and a
    document is sampled once for each integer its interval crosses. Documents are sorted by size,
    with ties broken by hash, so a source misses its target by less than its largest document.
    The result is deterministic and independent of partitioning.

    A null source is treated like any other, and a null text has size 0. A source with no words has
    target 0 and is not sampled. Duplicate rows and rows with a null id each count. Other columns
    only break ties, and empty input produces an empty result.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        row_key(docs).alias("row_key"), "doc_id", "source", size.alias("size")
    )
    doc_sizes = materialise(doc_sizes)
    sources = materialise(
        _with_target_sizes(_compute_source_weights(doc_sizes, config), config)
    )
    sources = sources.withColumnRenamed("source", "name")

    sampling_rate = F.zeroifnull(F.try_divide("target", "source_size"))
    row_hash = F.xxhash64(F.lit(config.seed), "row_key")
    bucket_cols = {
        "size_class": F.floor(F.log2(F.col("size") + 1) * _CLASSES_PER_DOUBLING),
        "size": F.col("size"),
        "lot": F.shiftright(row_hash, 64 - _RANDOM_BUCKET_BITS),
    }
    doc_sizes = doc_sizes.join(
        sources, F.col("source").eqNullSafe(F.col("name"))
    ).withColumns(bucket_cols)
    expected_copies = F.round(sampling_rate * (1 << _PART_BITS)).cast("long")
    doc_sizes = with_exclusive_prefix_sum(
        doc_sizes,
        "before",
        expected_copies,
        ["rank"],
        list(bucket_cols),
        [row_hash, "row_key"],
    )

    offset = F.pmod(F.xxhash64(F.lit(config.seed), "source"), F.lit(1 << _PART_BITS))
    start = F.col("before") + offset
    copies = F.shiftright(start + expected_copies, _PART_BITS) - F.shiftright(
        start, _PART_BITS
    )
    return doc_sizes.select(
        "row_key",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows unchanged, each repeated the number of times given by ``plan_mix``."""
    sampled_df = plan_mix(docs, config).filter("copies > 0").select("row_key", "copies")
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        join_documents(sampled_df, docs)
        .withColumn("copy", copy_number)
        .select("document.*")
    )


def _compute_source_weights(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, rank and weight. Sources may be high-cardinality, e.g. web hosts."""
    source_order = F.asc_nulls_last("source")
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    partitioned_df = materialise(
        source_sizes.repartitionByRange(source_order).withColumn(
            "part", F.spark_partition_id()
        )
    )
    ranked_df = with_exclusive_prefix_sum(
        partitioned_df, "rank", F.lit(1), [], ["part"], [source_order]
    )
    if isinstance(config.weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in config.weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        weight_index = (F.col("rank") % len(config.weights)).cast("int")
        weight = F.lit([float(weight) for weight in config.weights])[weight_index]
    return materialise(
        ranked_df.select("source", "source_size", "rank", weight.alias("weight"))
    )


def _with_target_sizes(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no more sources are capped."""
    cap = F.col("source_size") * float(config.max_repeats)
    weight = F.col("weight")
    level, n_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        remaining_budget = F.sum("source_size") * config.scale - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        level_expr = F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        next_level, next_n_capped = sources.agg(
            level_expr, F.count_if(is_capped)
        ).first()
        if next_level is None or next_n_capped <= n_capped:
            return sources.withColumn("target", F.least(weight * level, cap))
        level, n_capped = next_level, next_n_capped
