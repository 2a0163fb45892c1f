"""Test that each stage's output propagates to the end of the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from kerbline.plans.scratch import materialise
from kerbline.sources.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_data_dir,
    make_document,
    generate_text,
    table,
)
from tests.support.comparing import collect_sorted_values

PASSAGE = generate_text("passage", 20)


def write_pipeline_inputs(spark, path, rows) -> str:
    benchmark_df = create_literal_df(
        spark, [(1, PASSAGE)], "item_id bigint, text string"
    )
    return write_data_dir(path, documents=table(spark, rows), benchmark=benchmark_df)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [
        make_document(n, generate_text(n, 200), source=f"source {n % 3}")
        for n in range(30)
    ]
    rows += [
        make_document(30, f"{rows[0]['text']} more"),
        make_document(31, f"{generate_text(31, 100)} {PASSAGE}"),
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_pipeline_inputs(spark, tmp_path, rows)
    docs_df = table(spark, rows)
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialise(stage(spark, docs_df, data_dir))
        assert docs_df.columns == corpus_pipeline.COLUMNS + ["shard", "slot"] * (
            name == "sharding"
        )
        ids_by_stage.append(Counter(collect_sorted_values(docs_df, "doc_id")))
    identified, deduplicated, clean, mixed, sharded = ids_by_stage
    assert set(Counter(row["doc_id"] for row in rows) - identified) == {-1, -2, -3, -4}
    assert identified - deduplicated == {30: 1, -7: 1}
    assert deduplicated - clean == {31: 1}
    assert (
        set(mixed) <= set(clean)
        and clean.total() < mixed.total()
        and mixed <= clean + clean
    )
    assert (
        sharded == mixed
        and len(set(collect_sorted_values(docs_df, "shard", "slot"))) == mixed.total()
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_pipeline_inputs(spark, tmp_path, [])
    ).isEmpty()
