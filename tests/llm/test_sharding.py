"""Test that shards are balanced, contiguously indexed, deterministic and range-partitioned."""

from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbline.llm import queries
from kerbline.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_data_dir,
    make_document,
    generate_text,
    table,
)
from tests.support.comparing import collect_sorted_values


def assert_contiguous_slots(sharded_df) -> None:
    slots = collect_sorted_values(sharded_df, "shard", "slot")
    counts = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def get_shard_sizes(sharded_df) -> list[int]:
    return [
        size for _, size in sorted(sharded_df.groupBy("shard").sum("size").collect())
    ]


def test_splits_grid_into_quadrants_at_target_size(spark):
    docs = table(spark, [make_document(n, f"{n:03}") for n in range(256)])
    x = F.col("doc_id") % 16
    y = F.floor(F.col("doc_id") / 16) * 1000
    sharded_df = assign_shards(docs, [x, y], target_bytes=256)
    expected = [(n, 2 * (n % 16 >= 8) + (n >= 128)) for n in range(256)]
    assert collect_sorted_values(sharded_df, "doc_id", "shard") == expected


@pytest.mark.parametrize(
    "dimension",
    [
        "CASE doc_id WHEN 0 THEN NULL WHEN 1 THEN -1e308 WHEN 255 THEN 1e308 ELSE doc_id END",
        "power(1.2, doc_id)",
        "doc_id * 4.9e-324",
    ],
    ids=["outliers", "heavy tail", "tiny steps"],
)
def test_splits_at_exact_medians_regardless_of_distribution(spark, dimension):
    docs = table(spark, [make_document(n, f"{n:03}") for n in range(256)])
    sharded_df = assign_shards(docs, [F.expr(dimension)], shards=4)
    assert collect_sorted_values(sharded_df, "doc_id", "shard") == [
        (n, n // 64) for n in range(256)
    ]


def test_sharding_is_balanced_and_deterministic_with_many_duplicates(spark):
    docs = table(
        spark,
        [
            make_document(n, generate_text(n if n % 2 else "flood", 10 + n % 2 * n % 9))
            for n in range(3000)
        ],
    )
    sharded_df, rerun_df = (
        assign_shards(df, ["source"], shards=3) for df in (docs, docs.repartition(5))
    )
    sizes = get_shard_sizes(sharded_df)
    assert sizes == pytest.approx([sum(sizes) / 3] * 3, rel=0.02)
    assert_contiguous_slots(sharded_df)
    assert collect_sorted_values(
        sharded_df, "doc_id", "shard", "slot"
    ) == collect_sorted_values(rerun_df, "doc_id", "shard", "slot")


def test_edge_case_rows_are_preserved_and_written_in_slot_order(spark, tmp_path):
    docs = table(spark, EDGE_CASE_ROWS)
    sharded_df = shard_documents(
        docs, ["lang", "n_chars", F.lit(float("nan"))], shards=2
    )
    assert collect_sorted_values(
        sharded_df, "doc_id", "text", "size"
    ) == collect_sorted_values(docs, "doc_id", "text", "size")
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_slots = [
        pq.read_table(shard_dir)["slot"].to_pylist()
        for shard_dir in tmp_path.glob("*/shard=*")
    ]
    assert all(slots == list(range(len(slots))) for slots in written_slots)
    assert len(written_slots) == 2 and sum(map(len, written_slots)) == len(
        EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(table(spark, []), ["lang"], shards=2).isEmpty()


def test_computes_sizes_and_checksums_for_edge_case_rows(spark, tmp_path):
    sharded_df = queries.document_shards(
        spark, write_data_dir(tmp_path, documents=table(spark, EDGE_CASE_ROWS))
    )
    encoded = [(row["text"] or "").encode() for row in EDGE_CASE_ROWS]
    assert collect_sorted_values(sharded_df, "size", "text_crc32") == sorted(
        (len(t) + 1, crc32(t)) for t in encoded
    )


def test_sample_data_shards_are_balanced_and_colocate_duplicate_texts(
    spark, sample_data
):
    sharded_df = queries.document_shards(spark, sample_data)
    sizes = get_shard_sizes(sharded_df)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.03)
    assert_contiguous_slots(sharded_df)
    checksum_shard_pairs = set(collect_sorted_values(sharded_df, "text_crc32", "shard"))
    assert (
        len(checksum_shard_pairs)
        == len(dict(checksum_shard_pairs))
        < sharded_df.count()
    )
