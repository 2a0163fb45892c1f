"""Test that the fixity audit reports exactly the injected corruption. All archives are synthetic."""

import gzip
import random
from itertools import accumulate

import pytest

from kerbline.llm.fixity import audit_replicas, build_merkle_trees, read_replicas
from kerbline.llm.warc import split_records
from kerbline.sources.literals import create_literal_df
from tests.support.comparing import collect_sorted_values

ARCHIVES_SCHEMA = "replica string, archive string, content binary"


def record(record_id: int, size: int = 5000, packed: bool = True) -> bytes:
    header = (
        f"WARC/1.1\r\nWARC-Record-ID: <{record_id}>\r\ncontent-length: {size}\r\n\r\n"
    )
    uncompressed = (
        header.encode() + random.Random(record_id).randbytes(size) + b"\r\n\r\n"
    )
    return gzip.compress(uncompressed, mtime=0) if packed else uncompressed


def flip_bit(data: bytes, offset: int = 200) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


@pytest.mark.parametrize("packed", [True, False])
def test_valid_and_corrupt_segments_cover_every_byte(packed):
    valid = [record(n, size, packed) for n, size in enumerate([0, 3_000_000, 10])]
    parts = [
        b"junk",
        valid[0],
        valid[1],
        record(8, 900, packed)[:500],
        valid[2],
        b"WARC/1.1\r\n",
    ]
    segments = list(split_records(memoryview(b"".join(parts))))
    assert [segment.length for segment in segments] == [len(part) for part in parts]
    assert [segment.record_id for segment in segments] == [
        None,
        "<0>",
        "<1>",
        None,
        "<2>",
        None,
    ]


def test_locates_each_corruption_type_in_files(spark, tmp_path):
    gzipped = [record(n) for n in range(300)]
    plain = [record(n, packed=False) for n in range(3)]
    offsets = [0, *accumulate(map(len, gzipped))]
    originals = dict.fromkeys(["same", "deep/flip", "lost", "added"], gzipped) | {
        "plain": plain
    }
    corrupted = {
        ("a", "deep/flip"): [*gzipped[:250], flip_bit(gzipped[250]), *gzipped[251:]],
        ("b", "lost"): gzipped[:20] + gzipped[21:],
        ("c", "added"): [*gzipped, record(999)],
        ("a", "plain"): [plain[0], flip_bit(plain[1]), plain[2]],
    }
    for replica in "abc":
        (tmp_path / f"copy {replica}" / "deep").mkdir(parents=True)
        for name, records in originals.items():
            content = b"".join(corrupted.get((replica, name), records))
            (tmp_path / f"copy {replica}" / f"{name}.warc").write_bytes(content)
    archives_df = read_replicas(
        spark, {name: str(tmp_path / f"copy {name}") for name in "abc"}
    )
    findings_df = audit_replicas(build_merkle_trees(archives_df), "abc")
    assert collect_sorted_values(
        findings_df, "archive", "replica", "finding", "offset", "record_id"
    ) == [
        ("added.warc", "c", "extra", offsets[300], "<999>"),
        ("deep/flip.warc", "a", "missing", offsets[250], "<250>"),
        ("deep/flip.warc", "a", "unreadable", offsets[250], None),
        ("lost.warc", "b", "missing", offsets[20], "<20>"),
        ("lost.warc", "b", "moved", offsets[20], None),
        ("plain.warc", "a", "altered", len(plain[0]), "<1>"),
        *(("same.warc", replica, "intact", 0, None) for replica in "abc"),
    ]


def test_handles_ties_nulls_duplicates_and_missing_archives(spark):
    rows = [
        *[("a", "tie", record(1, 10)), ("b", "tie", record(1, 11))] * 2,
        *[("a", None, None), ("b", "", b"")] * 2,
        ("b", "absent", record(2)),
        (None, "tie", record(3)),
    ]
    archives_df = create_literal_df(spark, rows, ARCHIVES_SCHEMA).selectExpr(
        "*", "0 AS level", "0 AS digest"
    )
    assert collect_sorted_values(
        audit_replicas(build_merkle_trees(archives_df), "ab"),
        "archive",
        "replica",
        "finding",
    ) == [
        ("", "a", "intact"),
        ("", "b", "intact"),
        ("absent", "a", "missing"),
        ("tie", "b", "altered"),
    ]


def test_skips_subtrees_with_matching_digests(spark):
    rows = [
        (replica, "x", record(1, 70_000) + record(2, size))
        for replica, size in zip("ab", (1, 2))
    ]
    trees_df = build_merkle_trees(create_literal_df(spark, rows, ARCHIVES_SCHEMA))
    without_intact_leaf_df = trees_df.filter(
        "NOT (level = 0 AND branch = 0 AND replica = 'a')"
    )
    assert collect_sorted_values(
        audit_replicas(without_intact_leaf_df, "ab"), "finding", "record_id"
    ) == [("altered", "<2>")]


def test_handles_empty_input(spark):
    assert audit_replicas(
        build_merkle_trees(create_literal_df(spark, [], ARCHIVES_SCHEMA)), "ab"
    ).isEmpty()
