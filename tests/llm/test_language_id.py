"""Test the language identifier's gradients against finite differences and its held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.llm import queries, recurrent
from kerbline.llm.language_id import (
    IdentifierSettings,
    filter_by_language_score,
    train_identifier,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, generate_text, table
from tests.support.comparing import collect_rows, collect_sorted_values

ALPHABETS = {"en": "aeinorst", "el": "αβγδε", "xx": "kqvwxyz"}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        make_document(n, generate_text(n, 30, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(10)
    ]
    return train_identifier(
        table(spark, rows + EDGE_CASE_ROWS), IdentifierSettings(updates=40)
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = recurrent.GruNetwork(
        *(param.astype(float) for param in recurrent.init_network(3, 4, rng))
    )
    windows, labels = recurrent.split_into_windows(
        rng.integers(0, 3, 14), np.array([7, 2, 5]), 5
    )

    def compute_loss() -> float:
        target_probs = recurrent.predict_label_probabilities(network, windows)[
            :, labels, np.arange(len(labels))
        ]
        return -np.log(target_probs[windows != recurrent.PADDING]).mean()

    for weights, gradient in zip(
        network, recurrent.compute_gradients(network, windows, labels)
    ):
        step = rng.normal(size=weights.shape) * 1e-7
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_padding_does_not_affect_predictions():
    network = recurrent.init_network(3, 4, np.random.default_rng(0))
    data = np.arange(5)
    unpadded, padded = (
        recurrent.split_into_windows(data, np.array([5]), width)[0] for width in (5, 9)
    )
    probs = recurrent.predict_label_probabilities(network, padded)
    assert probs[:5] == pytest.approx(
        recurrent.predict_label_probabilities(network, unpadded)
    )
    assert not probs[5:].any()


def test_prediction_uses_full_text_and_handles_edge_cases(spark, identifier):
    mostly_greek = make_document(
        1, f"{generate_text(1, 2000)} {generate_text(2, 3000, ALPHABETS['el'])}", "xx"
    )
    docs_df = table(spark, [mostly_greek, *EDGE_CASE_ROWS])
    rows = collect_rows(
        docs_df.select("doc_id", identifier.predict(F.col("text")).alias("found"))
    )
    predictions = {row["doc_id"]: row["found"] for row in rows}
    assert len(rows) == 1 + len(EDGE_CASE_ROWS) and all(
        0 <= pred["score"] <= 1 for pred in predictions.values()
    )
    assert predictions[1]["lang"] == "el" and predictions[1][
        "byte_share"
    ] == pytest.approx(0.73, abs=0.05)
    assert [predictions[n]["lang"] for n in (-6, -7, None)] == ["en"] * 3
    assert [
        (predictions[n]["lang"], predictions[n]["score"]) for n in (-1, -2, -3, -4)
    ] == [("und", 0)] * 4


def test_untrained_model_predicts_und_and_drops_only_texts_without_letters(
    spark, identifier
):
    untrained = train_identifier(table(spark, []))
    docs_df = table(spark, EDGE_CASE_ROWS)
    languages_df = docs_df.select(
        untrained.predict(F.col("text"))["lang"].alias("found")
    )
    assert set(collect_sorted_values(languages_df, "found")) == {"und"}
    assert collect_sorted_values(
        filter_by_language_score(docs_df, untrained, 0.5), "doc_id"
    ) == [None, -7, -7, -7, -6, -5]
    assert filter_by_language_score(table(spark, []), identifier, 0.5).isEmpty()


def test_predicts_language_of_held_out_documents(spark, sample_data):
    ground_truth_df = spark.read.parquet(f"{sample_data}/documents.parquet")
    predictions_df = queries.document_languages(spark, sample_data)
    held_out_df = predictions_df.filter("held_out").join(ground_truth_df, "doc_id")
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
