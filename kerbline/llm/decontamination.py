"""Detect benchmark contamination in documents with a prefix-filtered set join in pure Spark SQL.

A *window* is a run of consecutive words from a benchmark item, represented as a set of shingles and
their positions. A matching document must contain all of them, so the prefix filter only needs to
join on the rarest shingle. Candidates that pass the length and position filters are then verified
against the document's shingles over a span of the window's size.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.bloom import with_bloom_match
from kerbline.llm.documents import (
    ROW_KEY_BYTES,
    ascii_lower,
    key_documents,
    row_key,
    text_or_empty,
)
from kerbline.plans.scratch import materialise
from kerbline.plans.sizing import broadcast_if_small

# Matches runs of digits, lower-case ASCII letters and non-ASCII characters.
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# All other characters, listed individually: Java's regex engine uses a lookup table for single
# characters but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}"
    for code in range(128)
    if not re.match(ALPHANUMERIC_WORD_PATTERN, chr(code))
)

_ROW_OVERHEAD_BYTES = 48


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    max_hit_percent: int = 5,
    shingle_words: int = 5,
) -> DataFrame:
    """Find each document's overlap with the items (``item_id``, ``text``) of a benchmark.

    A window is ``window_words`` consecutive words of an item, or all of a shorter item. Returns
    ``row_key``, ``doc_id``, ``n_words``, ``spans`` (word ranges covered by matching windows,
    zero-based and end-exclusive), ``n_hit`` (the number of words in those spans), ``item_ids``
    (sorted) and ``contaminated`` (at least one word and at least ``max_hit_percent`` of all words
    match). ``shingle_words`` only affects performance.

    Each document row produces one output row, including duplicates and rows with a null id. Null
    and empty texts have no words. Duplicate items count once, and items with a null id can match
    but are omitted from ``item_ids``. Other columns are ignored. An empty benchmark matches
    nothing, and empty ``docs`` produces an empty result.
    """
    windows = materialise(
        _build_benchmark_windows(benchmark, window_words, shingle_words)
    )
    distinct_windows = windows.select("window", "size", "shingles").distinct()
    window_shingles = materialise(
        distinct_windows.select(
            "*", F.posexplode("shingles").alias("offset", "shingle")
        )
    )
    doc_shingles = materialise(
        _find_shared_shingles(docs, window_shingles, shingle_words)
    )

    shared_shingles = doc_shingles.filter(F.col("shingle").isNotNull()).select(
        "row", "n_words", "place", "shingle"
    )
    prefixes = materialise(_select_rarest_shingles(window_shingles, shared_shingles))
    occurrences = materialise(
        _find_window_occurrences(
            shared_shingles, prefixes, max(window_words - shingle_words, 0)
        )
    )
    matched_items = (
        occurrences.select("row", "window").distinct().join(windows, "window")
    )
    item_ids = matched_items.groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    hits = _merge_spans(occurrences).join(item_ids, "row")

    n_hit = F.zeroifnull("n_hit")
    return (
        doc_shingles.filter(F.col("row_key").isNotNull())
        .join(hits, "row", "left")
        .select(
            "row_key",
            "doc_id",
            "n_words",
            F.coalesce("spans", F.array()).alias("spans"),
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * max_hit_percent)).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **overlap_options: int
) -> DataFrame:
    """Drop rows flagged by ``find_overlaps``, leaving the rest unchanged, including duplicates."""
    overlaps = find_overlaps(docs, benchmark, **overlap_options)
    contaminated_keys = materialise(overlaps.filter("contaminated").select("row_key"))
    contaminated_keys = broadcast_if_small(contaminated_keys, ROW_KEY_BYTES)
    return (
        key_documents(docs)
        .join(contaminated_keys, "row_key", "left_anti")
        .select("document.*")
    )


def _tokenize() -> Column:
    return F.array_remove(
        F.split(ascii_lower(text_or_empty()), f"[{_SEPARATORS}]+"), ""
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Build each item's windows, keyed by content hash so that identical windows share a key."""
    items = benchmark.select("item_id", _tokenize().alias("words")).filter(
        F.size("words") > 0
    )
    window_size = F.least(F.size("words"), F.lit(window_words))
    starts = F.sequence(F.lit(1), F.size("words") - window_size + 1)
    windows = items.withColumn("start", F.explode(starts)).select(
        "item_id",
        window_size.alias("size"),
        F.slice("words", "start", window_size).alias("words"),
    )
    width = F.least("size", F.lit(shingle_words))
    shingles = F.transform(
        F.sequence(F.lit(1), F.col("size") - width + 1),
        lambda start: F.array_join(F.slice("words", start, width), " "),
    )
    window_hash = F.unhex(F.sha2(F.array_join("words", " "), 256))
    return windows.select(
        "item_id", window_hash.alias("window"), "size", shingles.alias("shingles")
    )


def _find_shared_shingles(
    docs: DataFrame, window_shingles: DataFrame, shingle_words: int
) -> DataFrame:
    """Find the positions of benchmark shingles in the documents, in the only scan of the texts.

    Each document's first row is always kept, and is the only one with a non-null ``row_key``. A
    Bloom filter drops nearly all non-matching shingles map-side, so that a benchmark too large to
    broadcast does not cause a shuffle several times the size of the corpus. The filter operates on
    word arrays, and only shingles that pass it are concatenated into strings.
    """
    distinct_shingles = materialise(window_shingles.select("shingle").distinct())
    lookup = broadcast_if_small(
        distinct_shingles, F.octet_length("shingle") + _ROW_OVERHEAD_BYTES
    )
    widths = window_shingles.select(F.least("size", F.lit(shingle_words))).distinct()
    widths = sorted(width for (width,) in widths.collect()) or [shingle_words]

    def build_shingle(width: int) -> Column:
        words = F.slice("words", F.col("place") + 1, width)
        return F.when(F.col("place") + width <= F.size("words"), words)

    tokenized_docs = docs.select(
        F.monotonically_increasing_id().alias("row"),
        row_key(docs).alias("row_key"),
        "doc_id",
        _tokenize().alias("words"),
    )
    shingles = tokenized_docs.select(
        "*", F.posexplode_outer("words").alias("place", "word")
    ).select(
        "row",
        "row_key",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "place",
        F.posexplode(F.array(*map(build_shingle, widths))).alias(
            "variant", "candidate"
        ),
    )
    is_first = (F.zeroifnull("place") == 0) & (F.col("variant") == 0)
    return (
        with_bloom_match(
            shingles,
            "candidate",
            distinct_shingles.select(F.split("shingle", " ").alias("words")),
        )
        .filter(is_first | F.col("may_match"))
        .withColumn("candidate", F.array_join("candidate", " "))
        .join(lookup, F.col("candidate") == F.col("shingle"), "left")
        .filter(is_first | F.col("shingle").isNotNull())
        .withColumn("row_key", F.when(is_first, F.col("row_key")))
        .drop("variant", "candidate", "may_match")
    )


def _select_rarest_shingles(
    window_shingles: DataFrame, shared_shingles: DataFrame
) -> DataFrame:
    """Select each window's rarest shingle as its prefix.

    Windows with a shingle that appears in no document cannot match and are dropped.
    """
    shingle_counts = window_shingles.join(
        shared_shingles.groupBy("shingle").count(), "shingle", "left"
    )
    by_rarity = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "shingle", "offset"
    )
    rarest = shingle_counts.withColumn("rank", F.row_number().over(by_rarity)).filter(
        "rank = 1"
    )
    return rarest.filter(F.col("count").isNotNull()).drop("count", "rank")


def _find_window_occurrences(
    shared_shingles: DataFrame, prefixes: DataFrame, max_offset: int
) -> DataFrame:
    context_frame = (
        Window.partitionBy("row").orderBy("place").rangeBetween(-max_offset, max_offset)
    )
    context_df = shared_shingles.withColumn(
        "nearby", F.collect_list(F.struct("place", "shingle")).over(context_frame)
    )
    start = F.col("place") - F.col("offset")
    has_enough_shingles = F.size("nearby") >= F.size("shingles")
    is_in_bounds = (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    required_shingles = F.transform(
        "shingles",
        lambda text, index: F.struct(
            (start + index).alias("place"), text.alias("shingle")
        ),
    )
    has_all_shingles = F.forall(
        required_shingles, lambda shingle: F.array_contains("nearby", shingle)
    )
    return (
        context_df.join(prefixes, "shingle")
        .filter(has_enough_shingles & is_in_bounds & has_all_shingles)
        .select(
            "row", "window", start.alias("start"), (start + F.col("size")).alias("end")
        )
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    by_position = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    spans = (
        occurrences.withColumn("opens", is_new_span)
        .withColumn("span", F.count_if("opens").over(by_position))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
    )
