"""Test per-source targets against a reference allocation, and the sampled mix against the targets."""

from collections import Counter
from itertools import cycle

import pytest

from kerbline.llm import queries
from kerbline.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_data_dir,
    make_document,
    generate_text,
    table,
    tokenise,
)
from tests.support.comparing import collect_rows, collect_sorted_values

SOURCES = ["hot"] * 6 + ["Z", "a", "a", "", "￿", "😀", None]
ROWS = [
    make_document(n, generate_text(n, n % 40), source=SOURCES[n % len(SOURCES)])
    for n in range(1500)
]
ROWS += [*EDGE_CASE_ROWS, make_document(-9, "", source="wordless")]


def compute_expected_allocation(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, budget = (
        dict(zip(sorted_sources, cycle([3, 1, 2]))),
        {},
        1.5 * sizes.total(),
    )
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def test_each_source_is_within_one_document_of_target(spark, tmp_path):
    sizes = Counter()
    for row in ROWS:
        sizes[row["source"]] += len(tokenise(row["text"]))
    mix_rows = collect_rows(
        queries.source_mix(
            spark, write_data_dir(tmp_path, documents=table(spark, ROWS))
        )
    )
    assert len(mix_rows) == len(ROWS)
    for source, target in compute_expected_allocation(sizes).items():
        source_rows = [row for row in mix_rows if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )
        assert all(
            abs(row["copies"] - target / max(sizes[source], 1)) < 1
            for row in source_rows
        )


def test_sampled_rows_match_plan_regardless_of_partitioning(spark):
    docs_df = table(spark, ROWS)
    config = MixConfig({"hot": 1, "é": 5, None: 1}, scale=0.3)
    planned_copies = Counter()
    for doc_id, copies in collect_sorted_values(
        plan_mix(docs_df, config), "doc_id", "copies"
    ):
        planned_copies[doc_id] += copies
    mixed_df = mix_documents(docs_df.repartition(7), config)
    sampled = collect_sorted_values(mixed_df, "doc_id", "source")
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(doc_id for doc_id, _ in sampled) == planned_copies
        and planned_copies[-5] == 2
    )
    assert {source for _, source in sampled} == {"hot", "é", None}


def test_respects_max_repeats_and_handles_empty_input(spark):
    oversampling_config = MixConfig([1, 2], scale=10, max_repeats=3)
    docs_df = table(
        spark, [make_document(1, "a b", source="x"), make_document(2, "c", source="y")]
    )
    assert collect_sorted_values(
        mix_documents(docs_df, oversampling_config), "doc_id"
    ) == [1, 1, 1, 2, 2, 2]
    assert mix_documents(table(spark, []), oversampling_config).isEmpty()
