"""Test the label model on votes of known accuracy, and the quality scorer on unseen labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.llm import labellers, queries
from kerbline.llm.quality import train_scorer
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, generate_text, table
from tests.support.comparing import collect_sorted_values


def test_estimates_labeller_accuracies_from_agreement_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = rng.choice([labellers.GOOD, labellers.BAD], (50_000, 1))
    is_correct, has_vote = rng.random((2, 50_000, 5)) < np.array(
        [[accuracies], [[0.6] * 5]]
    )
    votes = np.where(is_correct, true_labels, -true_labels) * has_vote
    pattern_counts = np.unique(votes, axis=0, return_counts=True)
    assert labellers.estimate_accuracies(*pattern_counts) == pytest.approx(
        accuracies, abs=0.02
    )


def test_scores_junk_low_and_handles_edge_cases(spark):
    good_rows = [make_document(1, generate_text(n, 60) + ".") for n in range(40)]
    all_caps_rows = [
        make_document(2, generate_text(n, 60).upper().replace(" ", "!!! "))
        for n in range(8)
    ]
    repetitive_rows = [
        make_document(3, (generate_text(n, 3) + "\n") * 40) for n in range(8)
    ]
    docs_df = table(spark, good_rows + all_caps_rows + repetitive_rows + EDGE_CASE_ROWS)
    scored_df = docs_df.withColumn("score", train_scorer(docs_df).score(F.col("text")))
    scores = collect_sorted_values(scored_df, "doc_id", "score")
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        (score > 0.5) == (doc_id == 1)
        for doc_id, score in scores
        if doc_id in (1, 2, 3)
    )
    assert [score for doc_id, score in scores if doc_id in (-1, -2, -3)] == [0, 0, 0]


@pytest.mark.parametrize("rows", [[], [make_document(1, None)]])
def test_score_is_neutral_without_training_text(spark, rows):
    score = train_scorer(table(spark, rows)).score(F.col("text"))
    assert table(spark, [make_document(1, "word")]).select(score).first()[0] == 0.5
    assert table(spark, rows).select(score).count() == len(rows)


def test_scorer_agrees_with_unseen_labels(spark, sample_data):
    labels_df = spark.read.parquet(f"{sample_data}/labels.parquet")
    scored_df = queries.document_quality(spark, sample_data).join(labels_df, "doc_id")
    keep_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1
