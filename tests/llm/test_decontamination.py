"""Test join-based decontamination against a brute-force sliding-window reference."""

import re

import pytest
from pyspark.sql import functions as F

from kerbline.llm import decontamination, queries, sql
from kerbline.llm.decontamination import (
    ALPHANUMERIC_WORD_PATTERN,
    drop_contaminated,
    find_overlaps,
)
from kerbline.llm.documents import ascii_lower, text_or_empty
from kerbline.session import scoped_settings
from kerbline.sources.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    generate_text,
    table,
    tokenise,
)
from tests.support.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)

BENCHMARK_WORDS = generate_text("item", 30, "bcdfg").split()
BENCHMARK_ITEMS = [
    (1, " ".join(BENCHMARK_WORDS)),
    (1, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[5:20])),
    (2, "Été"),
    (3, "la la la"),
    (4, "zu " * 14),
    (5, "one two three four five six seven"),
    (None, "no id"),
    (6, None),
    (7, " ... "),
]
ROWS = EDGE_CASE_ROWS + [
    make_document(1, "x " + ", ".join(BENCHMARK_WORDS).upper()),
    make_document(2, " ".join(BENCHMARK_WORDS[:12] + ["gap"] + BENCHMARK_WORDS[12:24])),
    make_document(3, " ".join(BENCHMARK_WORDS[17:] + ["x"] + BENCHMARK_WORDS[:13])),
    make_document(4, "la la la la x la la"),
    make_document(5, "zu " * 12 + "x " + "zu " * 20),
    make_document(6, "one two three four five six x two three four five six seven"),
    make_document(7, "one two three four five six seven no id"),
    make_document(8, "no id" + " x" * 38),
    make_document(9, "no id" + " x" * 39),
]


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string").selectExpr(
        "*", "1 AS size"
    )


def compute_expected_contamination(row: dict) -> dict:
    words = tokenise(row["text"], ALPHANUMERIC_WORD_PATTERN)
    hit_positions = set()
    item_ids = set()
    for item_id, text in BENCHMARK_ITEMS:
        item_words = tokenise(text, ALPHANUMERIC_WORD_PATTERN)
        size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "spans": sorted(hit_positions),
        "n_hit": len(hit_positions),
        "item_ids": sorted(item_ids - {None}),
        "contaminated": bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    }


@pytest.mark.parametrize("shingle_words", [1, 5])
def test_flags_exactly_the_words_in_matching_ngrams(spark, shingle_words):
    overlaps_df = find_overlaps(
        table(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS), 13, 5, shingle_words
    )
    actual = collect_rows(overlaps_df.drop("row_key"))
    for row in actual:
        row["spans"] = [
            i for span in row["spans"] for i in range(span["start"], span["end"])
        ]
    assert_same_rows(actual, [compute_expected_contamination(row) for row in ROWS])


def test_split_tokeniser_matches_regex_extraction(spark):
    # Synthetic input: every character up to U+02FF in every position, plus malformed UTF-8.
    texts = [f"{c}a{c}{c}B 😀{c}".encode() for c in map(chr, range(0x300))]
    texts += [None, b"", b" ,", b"a\xff b\xe2\x82, \xc3", b"\x80A \xed\xa0\x80.x"]
    df = create_literal_df(spark, [(text,) for text in texts], "text binary")
    regex_tokens = F.regexp_extract_all(
        ascii_lower(text_or_empty()), F.lit(ALPHANUMERIC_WORD_PATTERN), 0
    )
    tokens_match = decontamination._tokenize().eqNullSafe(regex_tokens)
    assert df.selectExpr("string(text) AS text").filter(tokens_match).count() == len(
        texts
    )


def test_shingle_strings_are_built_only_after_bloom_filter(spark, capsys):
    shingles_df = create_literal_df(
        spark, [("a b c d e", 13)], "shingle string, size int"
    )
    decontamination._find_shared_shingles(table(spark, ROWS), shingles_df, 5).explain()
    plan = capsys.readouterr().out
    after_filter, before_filter = re.split(
        r"BroadcastHashJoin \[\(shiftrightunsigned", plan
    )
    per_word_plan = before_filter[: before_filter.index("monotonically_increasing_id")]
    assert "array_join" in after_filter and not re.search(
        "array_join|concat_ws", per_word_plan
    )
    assert "regexp_extract_all" not in plan


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = table(spark, ROWS)
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_values(clean_df, "doc_id") == [
        None,
        -7,
        -7,
        -7,
        -6,
        -4,
        -3,
        -2,
        -1,
        2,
        6,
        9,
    ]


def test_handles_empty_inputs(spark):
    assert find_overlaps(table(spark, []), benchmark(spark, BENCHMARK_ITEMS)).isEmpty()
    overlaps_df = find_overlaps(table(spark, EDGE_CASE_ROWS), benchmark(spark, []))
    assert collect_sorted_values(overlaps_df, "n_hit") == [0] * len(EDGE_CASE_ROWS)


def test_matches_reference_sql_on_sample_data(spark, sample_data):
    overlaps_df = queries.benchmark_overlaps(spark, sample_data)
    assert_matches_sql(overlaps_df, sql.BENCHMARK_OVERLAPS, sample_data)


def test_matches_reference_sql_when_benchmark_is_too_large_to_broadcast(
    spark, sample_data, monkeypatch
):
    monkeypatch.setattr("kerbline.plans.sizing._BROADCAST_BYTES", 0)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        overlaps_df = queries.benchmark_overlaps(spark, sample_data)
        assert_matches_sql(overlaps_df, sql.BENCHMARK_OVERLAPS, sample_data)
