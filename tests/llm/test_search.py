"""Test tiled top-k vector search against a brute-force sort of all scores."""

import math
import random
from operator import mul

import pytest
from pyspark.sql import functions as F

from kerbline.llm import queries, sql
from kerbline.llm.search import TilingSettings, quantise, find_top_k_matches
from kerbline.sources.literals import create_literal_df
from tests.support.comparing import assert_matches_sql, collect_sorted_values

_RNG = random.Random(4)
TIED_VECTORS = [(n, _RNG.choices([-1, 0, 1], k=3)) for n in range(60)]
VALID_VECTORS = [
    *TIED_VECTORS,
    TIED_VECTORS[0],
    (60, []),
    (61, [2]),
    (62, [1] * 5000),
    (63, [2**40, 1]),
    (64, [2**20 + 1]),
]
INVALID_VECTORS = [(70, None), (71, [9, None]), (None, [9, 9, 9])]


def make_vectors_df(spark, rows):
    extra_columns = dict.fromkeys(["score", "rank", "shard", "block"], F.lit("extra"))
    return create_literal_df(
        spark, rows, "vec_id long, vector array<long>"
    ).withColumns(extra_columns)


@pytest.mark.parametrize(
    ("k", "tiling"),
    [(5, TilingSettings()), (5, TilingSettings(7, 3, 3)), (99, TilingSettings(40, 20))],
)
def test_ties_and_edge_cases_match_brute_force_for_any_tiling(spark, k, tiling):
    expected = []
    for query_id, query in dict(VALID_VECTORS).items():
        scores = [
            (min(sum(map(mul, query, v)), 2**63 - 1), n)
            for n, v in VALID_VECTORS
            if n != query_id
        ]
        top_k = sorted(scores, key=lambda match: (-match[0], match[1]))[:k]
        expected += [
            (query_id, rank, n, score) for rank, (score, n) in enumerate(top_k, start=1)
        ]
    vectors_df = make_vectors_df(spark, VALID_VECTORS + INVALID_VECTORS)
    matches_df = find_top_k_matches(vectors_df, vectors_df, k, tiling)
    assert (
        collect_sorted_values(matches_df, "query_id", "rank", "vec_id", "score")
        == expected
    )


def test_no_matches_for_empty_inputs_or_single_vector(spark):
    single_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert all(
        find_top_k_matches(*dfs, k=5).isEmpty()
        for dfs in [
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        ]
    )


def test_quantises_only_finite_vectors(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [math.nan]),
        (2, [1.0, -math.inf]),
        (3, [None]),
        (4, None),
    ]
    embeddings_df = create_literal_df(spark, rows, "id int, embedding array<float>")
    quantised_df = embeddings_df.withColumn(
        "vector", quantise(F.col("embedding"), 256)
    ).dropna()
    assert collect_sorted_values(quantised_df, "id", "vector") == [(0, [128, -1])]


def test_matches_reference_sql_on_sample_data(spark, sample_data):
    matches_df = queries.nearest_embeddings(spark, sample_data)
    assert_matches_sql(matches_df, sql.NEAREST_EMBEDDINGS, sample_data)
