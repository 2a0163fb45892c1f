"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import functions as F

from kerbline.llm import linking, queries, sql
from kerbline.llm.minhash import MinHashSettings
from kerbline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from kerbline.llm.stars import find_connected_components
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


def least_connected(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_near_duplicates(
    rows: list[dict], shingle_size: int, threshold: Fraction
) -> list[dict]:
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (tokenise(row["text"]) for row in rows)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and len(a & b) >= threshold * len(a | b)
    ]
    labels = least_connected(len(rows), edges)

    def get_min_doc_id(label: int) -> int | None:
        doc_ids = {
            row["doc_id"] for row, row_label in zip(rows, labels) if row_label == label
        }
        return min(doc_ids - {None}, default=None)

    return [
        {
            "doc_id": row["doc_id"],
            "n_shingles": len(shingles),
            "component_id": get_min_doc_id(label),
        }
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def test_connected_components_label_chain_and_hub_with_min_node_id(spark):
    chain = pairwise(random.Random(1).sample(range(60), 60))
    edges = [
        *chain,
        *((99, leaf) for leaf in range(60, 99)),
        (7, 7),
        (200, 200),
        (5, None),
    ]
    components_df = find_connected_components(
        create_literal_df(spark, edges, "a long, b long")
    )
    assert collect_sorted_values(components_df, "node", "component") == [
        (n, 60 * (n >= 60)) for n in range(100)
    ]


def test_tiling_preserves_connectivity_of_large_group_with_low_degree_centre(spark):
    def are_close(payloads):
        positions = np.array(payloads.to_pylist(), int)
        return np.abs(positions[:, None] - positions) <= 3

    positions = random.Random(2).sample(range(300), 120)
    members = [(0, node, 0, str(position)) for node, position in enumerate(positions)]
    schema = "group long, node long, centrality long, payload string"
    edges_df = linking.find_spanning_edges(
        create_literal_df(spark, members, schema), are_close, block_rows=16
    )
    expected_edges = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if abs(positions[a] - positions[b]) <= 3
    ]
    assert least_connected(120, edges_df.collect()) == least_connected(
        120, expected_edges
    )


def test_large_clusters_chains_borderline_pairs_and_edge_cases_match_brute_force(spark):
    rng = random.Random(3)
    base = generate_text("base", 80).split()
    chain_words = [f"w{n}" for n in range(200)]
    variants = (
        [word if rng.random() > 0.03 else f"e{n}" for word in base] for n in range(90)
    )
    chain = (chain_words[start : start + 100] for start in range(0, 100, 6))
    at_threshold = [[f"t{n}" for n in range(size)] for size in (19, 22)]
    below_threshold = [[f"u{n}" for n in range(size)] for size in (18, 21)]
    texts = [
        *variants,
        *chain,
        *at_threshold,
        *below_threshold,
        *[base] * 20,
        ["A", "b"],
        ["a", "", "B"],
    ]
    rows = EDGE_CASE_ROWS + [
        make_document(n, " ".join(words)) for n, words in enumerate(texts)
    ]
    rows.append(make_document(None, " ".join(base)))
    groups_df = group_near_duplicates(
        table(spark, rows), MinHashSettings(3, 0.85), block_rows=4
    )
    actual = collect_rows(groups_df.select("doc_id", "n_shingles", "component_id"))
    assert_same_rows(actual, brute_force_near_duplicates(rows, 3, Fraction(85, 100)))


def test_texts_sharing_only_a_template_skip_tiled_comparison(spark, monkeypatch):
    template = generate_text("template", 100)
    rows = [
        make_document(n, f"{template} {generate_text(n, 22, 'bcdfghjklm')}")
        for n in range(300)
    ]
    rows += [make_document(300 + n, f"{rows[n]['text']} again") for n in range(3)]
    replication_factors = []
    original_forests = linking._forests

    def forests_spy(members_df, tiles, *args):
        replication_factors.append(
            members_df.select(F.explode(tiles)).count() / max(members_df.count(), 1)
        )
        return original_forests(members_df, tiles, *args)

    monkeypatch.setattr(linking, "_forests", forests_spy)
    groups_df = group_near_duplicates(
        table(spark, rows), MinHashSettings(3, 0.85), block_rows=3
    )
    actual = collect_rows(groups_df.select("doc_id", "n_shingles", "component_id"))
    assert_same_rows(actual, brute_force_near_duplicates(rows, 3, Fraction(85, 100)))
    assert max(replication_factors) < 5


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text("copied", 200)
    docs_df = table(
        spark,
        EDGE_CASE_ROWS
        + [
            make_document(3, text),
            make_document(2, f"{text} x"),
            make_document(2, f"{text} y"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_values(deduplicated_df, "doc_id") == [
        None,
        -7,
        -7,
        -6,
        -5,
        -4,
        -3,
        -2,
        -1,
        2,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_matches_reference_sql_on_sample_data(spark, sample_data):
    groups_df = queries.near_duplicate_groups(spark, sample_data)
    assert_matches_sql(groups_df, sql.NEAR_DUPLICATE_GROUPS, sample_data)
