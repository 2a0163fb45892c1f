"""Test the hidden Markov model against path enumeration, and token counts against plain Python."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.llm import hidden_markov, queries
from kerbline.llm.language_model import ModelSettings, score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    generate_text,
    table,
    tokenise,
)
from tests.support.comparing import assert_same_rows, collect_rows

SEQUENCES = [[1, 2], [0, 3, 3, 1, 2], [2], [3, 0, 1]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([len(seq) for seq in SEQUENCES])
MODEL = hidden_markov.init_model(np.arange(1.0, 5), states=3, seed=1)


def compute_path_probabilities(sequence: list[int]) -> dict[tuple, float]:
    return {
        path: MODEL.starts[path[0]]
        * math.prod(MODEL.moves[transition] for transition in pairwise(path))
        * math.prod(MODEL.emissions[sequence, path])
        for path in product(range(3), repeat=len(sequence))
    }


def test_likelihood_equals_sum_over_all_paths():
    expected = [
        math.log10(sum(compute_path_probabilities(sequence).values()))
        for sequence in SEQUENCES
    ]
    assert hidden_markov.compute_log10_likelihoods(
        MODEL, SYMBOLS, LENGTHS
    ) == pytest.approx(expected)


def test_expected_counts_weight_paths_by_posterior_probability():
    expected = hidden_markov.Tables(*map(np.zeros_like, MODEL))
    for sequence in SEQUENCES:
        path_probs = compute_path_probabilities(sequence)
        for path, joint_prob in path_probs.items():
            posterior = joint_prob / sum(path_probs.values())
            expected.starts[path[0]] += posterior
            for transition in pairwise(path):
                expected.moves[transition] += posterior
            np.add.at(expected.emissions, (sequence, path), posterior)
    counts = hidden_markov.compute_expected_counts(MODEL, SYMBOLS, LENGTHS)
    assert counts.stacked() == pytest.approx(expected.stacked())


def test_counts_are_exact_on_edge_cases_and_results_are_independent_of_broadcast_size(
    spark,
):
    rows = EDGE_CASE_ROWS + [
        make_document(n, generate_text(n, 40, "abcXYZ")) for n in range(20)
    ]
    train_mask = [row["doc_id"] is not None and row["doc_id"] % 3 != 0 for row in rows]
    doc_tokens = [[*tokenise(row["text"]), " "] for row in rows]
    counts = Counter(
        token
        for tokens, is_training in zip(doc_tokens, train_mask)
        if is_training
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        {
            "doc_id": row["doc_id"],
            "is_training": is_training,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in tokens
            ),
        }
        for row, tokens, is_training in zip(rows, doc_tokens, train_mask)
    ]
    small_broadcast_df, large_broadcast_df = (
        score_documents(
            table(spark, rows),
            F.col("doc_id") % 3 != 0,
            ModelSettings(
                iterations=2,
                own_symbols=8,
                listed_words=broadcast_size,
                piece_tokens=16,
            ),
        )
        for broadcast_size in (8, 1000)
    )
    assert_same_rows(collect_rows(small_broadcast_df.drop("score")), expected)
    assert_same_rows(collect_rows(small_broadcast_df), collect_rows(large_broadcast_df))
    assert all(-math.inf < row["score"] < 0 for row in collect_rows(small_broadcast_df))


def test_text_probabilities_sum_to_one(spark):
    """With a single word class, the two known words and one unknown word cover every token."""
    train_rows = [make_document(-1, "")] * 200 + [
        make_document(-1, "a"),
        make_document(-1, "a"),
        make_document(-1, "b"),
    ]
    texts = (
        " ".join(words)
        for length in range(7)
        for words in product("ab?", repeat=length)
    )
    docs_df = table(spark, train_rows + [make_document(1, text) for text in texts])
    scores_df = score_documents(
        docs_df, F.col("doc_id") < 0, ModelSettings(2, iterations=1, kinds=1)
    )
    total_prob = (
        scores_df.filter("doc_id = 1").agg(F.sum(10 ** F.col("score"))).first()[0]
    )
    assert 0.999 < total_prob <= 1 + 1e-9


def test_handles_empty_training_set_and_empty_input(spark):
    settings = ModelSettings(iterations=1)
    (row,) = collect_rows(
        score_documents(table(spark, [make_document(1, "a b")]), F.lit(False), settings)
    )
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (3, 0, 0, 0)
    assert row["score"] == pytest.approx(-3 * math.log10(settings.kinds + 1))
    assert score_documents(table(spark, []), F.lit(True), settings).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_data):
    held_out_df = queries.language_model_scores(spark, sample_data).filter("held_out")
    gain_per_token = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    assert held_out_df.agg(gain_per_token).first()[0] > 0.3
