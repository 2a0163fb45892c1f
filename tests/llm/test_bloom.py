"""Test that the Bloom filter has no false negatives and few false positives."""

import pytest
from pyspark.sql import functions as F

from kerbline.llm.bloom import with_bloom_match


def make_shingles_df(spark, count):
    return spark.range(count).withColumn("value", F.concat(F.lit("shingle "), "id"))


@pytest.mark.parametrize(
    "words, most_strangers", [(1, 99_000), (210, 1_500), (1 << 21, 0)]
)
def test_no_false_negatives_and_bounded_false_positives(spark, words, most_strangers):
    keys_df = make_shingles_df(spark, 1000).select("value")
    flagged_df = with_bloom_match(
        make_shingles_df(spark, 100_000), "value", keys_df.union(keys_df), words
    )
    assert flagged_df.columns == ["id", "value", "may_match"]
    assert flagged_df.filter("may_match and id < 1000").count() == 1000
    assert flagged_df.filter("may_match and id >= 1000").count() <= most_strangers


def test_nulls_and_empty_key_set_never_match(spark):
    df = make_shingles_df(spark, 2).withColumn(
        "value", F.when(F.col("id") > 0, F.col("value"))
    )
    for keys_df, expected in [(df, [False, True]), (df.limit(0), [False, False])]:
        flagged_df = with_bloom_match(df, "value", keys_df.select("value")).orderBy(
            "id"
        )
        assert [row.may_match for row in flagged_df.collect()] == expected
