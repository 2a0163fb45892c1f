"""Test the row, routing, grouping and window operators on small, hand-checked inputs."""

import sys

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbline.functions.clock import SECOND
from kerbline.functions.plates import NO_TEXTS, normalise_plate, extract_plate
from kerbline.operators import grouping, routing, rows, windows
from kerbline.sections.geometry import build_measuring_points
from kerbline.sources.dataset import SCHEMAS
from kerbline.sources.literals import create_literal_df
from kerbline.text.words import run_word_count, uppercase_words
from tests.support.building import at
from tests.support.comparing import collect_rows, collect_sorted_values


@pytest.fixture
def towns(spark):
    records = [
        ("north", "b"),
        ("north", None),
        ("north", "b"),
        ("south", "a"),
        (None, "c"),
    ]
    return create_literal_df(spark, records, "region string, town string")


def test_literal_records_must_match_schema(spark):
    assert collect_sorted_values(create_literal_df(spark, [2, 1], "n bigint"), "n") == [
        1,
        2,
    ]
    with pytest.raises(ValueError, match="not in the schema"):
        create_literal_df(spark, [{"m": 1}], "n bigint")
    with pytest.raises(ValueError):
        create_literal_df(spark, [(1, 2)], "n bigint")


def test_tokenisation_matches_python_split_for_every_character(spark):
    characters = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    text = "x".join(characters)
    tokens = rows.flat_map_tokens(
        create_literal_df(spark, [text], "text string"), "text"
    )
    assert [row["word"] for row in collect_rows(tokens)] == text.split()


def test_word_count_reads_files_and_prints(spark, tmp_path, capsys):
    (tmp_path / "a.txt").write_text("más  o menos,\n\nMás o\r\n", encoding="utf-8")
    (tmp_path / "b.txt").write_text(" o\xa0straße", encoding="utf-8")
    counts = dict(
        collect_sorted_values(
            run_word_count(spark, str(tmp_path)), "word", "occurrences"
        )
    )
    assert counts == {"más": 1, "Más": 1, "o": 3, "menos,": 1, "straße": 1}
    assert "menos," in capsys.readouterr().out
    tokens = collect_sorted_values(uppercase_words(spark, str(tmp_path)), "token")
    assert tokens == ["MENOS,", "MÁS", "MÁS", "O", "O", "O", "STRASSE"]


def test_partitions_by_category_and_rejects_unmatched_rows(towns):
    split = routing.partition_by_category(towns, "region", ["east", "north"])
    assert [output.count() for output in split.outputs] == [0, 3]
    assert collect_sorted_values(split.rejects, "town") == ["a", "c"]


def test_unroutable_rows_raise_instead_of_being_dropped(towns):
    strict_split = routing.partition_by_category(
        towns, "region", ["north", "south"], strict=True
    )
    with pytest.raises(PySparkException, match="no output for the value null"):
        strict_split.outputs[0].collect()
    with pytest.raises(PySparkException, match="no output for the value south"):
        routing.split_by_tag(towns.dropna(), F.col("region"), ["north"])[
            "north"
        ].collect()
    with pytest.raises(ValueError, match="distinct"):
        routing.partition_by_category(towns, "region", ["north", "north"])


def test_cogroup_preserves_duplicates_nulls_and_unmatched_keys(towns):
    inputs = {"left": towns, "right": towns.filter("town = 'a'")}
    assert collect_sorted_values(
        grouping.cogroup_by_key(inputs, ["region"], "town"), "region", *inputs
    ) == [
        (None, ["c"], []),
        ("north", [None, "b", "b"], []),
        ("south", ["a"], ["a"]),
    ]


def test_group_by_key_splits_large_groups_into_chunks(spark):
    numbers = spark.range(1000).select(
        F.lit("hot").alias("key"), (F.col("id") % 500).alias("n")
    )
    chunks = collect_sorted_values(
        grouping.group_by_key(numbers, ["key"], "n", chunks=8), "values"
    )
    assert len(chunks) == 8
    assert sorted(sum(chunks, [])) == sorted(list(range(500)) * 2)


def test_combine_accepts_custom_aggregate_function(towns):
    max_df = grouping.combine_per_key(towns, ["region"], "town", F.max)
    assert collect_sorted_values(max_df, "total", "value_count") == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
    ]
    assert collect_sorted_values(
        grouping.combine_globally(towns, "town", F.min), "total"
    ) == ["a"]


def test_combine_globally_returns_no_rows_for_empty_input(spark):
    assert grouping.combine_globally(spark.range(0), "id").count() == 0


def test_windows_are_start_inclusive_and_end_exclusive(spark):
    records = [(at(0), 5), (at(9), 7), (at(10), 1), (at(35), 20), (at(60), 3)]
    temps = create_literal_df(spark, records, "event_time timestamp, temp bigint")
    aggregations = [F.sum("temp").alias("total")]
    tumbling_df = windows.tumbling_window(temps, 10 * SECOND, aggregations)
    sliding_df = windows.sliding_window(temps, 60 * SECOND, 20 * SECOND, aggregations)
    assert dict(collect_sorted_values(tumbling_df, "window_start", "total")) == {
        at(start): total for start, total in {0: 12, 10: 1, 30: 20, 60: 3}.items()
    }
    assert dict(collect_sorted_values(sliding_df, "window_start", "total")) == {
        at(start): total
        for start, total in {-40: 13, -20: 33, 0: 33, 20: 23, 40: 3, 60: 3}.items()
    }
    with pytest.raises(ValueError, match="period"):
        windows.sliding_window(temps, SECOND, 2 * SECOND, aggregations)


def test_plates_are_extracted_by_regex_and_normalised(spark):
    text_lists = [["TAXI", None, "x ABC-1234 XYZ 9999"], [], ["STOP", "12 AB"], None]
    texts_df = create_literal_df(
        spark, [{"texts": texts} for texts in text_lists], "texts array<string>"
    )
    plate = extract_plate("texts")
    plates_df = texts_df.select(
        plate, normalise_plate(plate), extract_plate("texts", r"\d\d [A-Z]{2}$")
    )
    assert [tuple(row) for row in plates_df.collect()] == [
        ("ABC-1234", "ABC1234", None),
        (NO_TEXTS, None, NO_TEXTS),
        (None, None, "12 AB"),
        (None, None, None),
    ]


def test_measuring_points_span_the_section(spark):
    sections = create_literal_df(
        spark, [("R1", None, 40, -74, 41, -72)], SCHEMAS["road_sections"]
    )
    expected = [(40 + step / 4, -74 + step / 2) for step in range(5)]
    assert (
        collect_sorted_values(build_measuring_points(sections, 5), "lat", "lon")
        == expected
    )
    with pytest.raises(ValueError, match="at least two"):
        build_measuring_points(sections, 1)
