"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document, and their accuracies are estimated from how they agree.
The resulting soft labels train a linear model on hashed features, which can also score documents
on which the labellers abstain or conflict.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm import labellers
from kerbline.llm.descent import Adam
from kerbline.llm.documents import uniform
from kerbline.llm.words import (
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    combine_hashes,
    slice_batches,
    lengths_to_parent_indices,
    mix64,
    split_words,
)

_BATCH_TEXT_BYTES = 2 << 20

# Maps bytes to word shapes: A-Z to "A", a-z and non-ASCII bytes to "a", and digits to "0".
_WORD_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
_WORD_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_WORD_SHAPE_TABLE[ord("a") : ord("z") + 1] = _WORD_SHAPE_TABLE[128:] = ord("a")
_WORD_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class ScorerSettings:
    """The scorer has ``buckets`` weights and is fitted on at most ``sample_rows`` distinct texts.

    The labellers' accuracies are always estimated from all documents.
    """

    buckets: int = 1 << 14
    sample_rows: int = 4096
    updates: int = 120
    shrinkage: float = 1e-5


@dataclass(frozen=True)
class QualityScorer:
    accuracies: dict[str, float]
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is high quality, or 0 if it is null or blank."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            record_batches = (pa.record_batch([texts], ["text"]) for texts in batches)
            for batch in slice_batches(record_batches, "text", _BATCH_TEXT_BYTES):
                words = split_words(batch["text"], lower=False)
                word_scores = self.weights[
                    _hash_features(words, len(self.weights))
                ].sum(axis=0)
                text_scores = np.bincount(
                    lengths_to_parent_indices(words.per_text), word_scores, len(batch)
                )
                probabilities = _sigmoid(text_scores / np.maximum(words.per_text, 1))
                yield pa.array(probabilities * (words.per_text > 0))

        return F.arrow_udf(score_batches, "double")(text)


def train_scorer(
    docs: DataFrame, settings: ScorerSettings = ScorerSettings()
) -> QualityScorer:
    """Train a quality scorer using only the ``text`` column.

    Null is treated as an empty text. Duplicate texts all count towards the vote totals, but are
    deduplicated in the training sample. Empty input gives a scorer that returns 0.5 for every text
    with at least one word.
    """
    texts = docs.select("text")
    vote_counts = (
        texts.mapInArrow(_label_batches, "ballot binary")
        .groupBy("ballot")
        .count()
        .toArrow()
    )
    vote_counts = vote_counts.sort_by("ballot")
    accuracies = labellers.estimate_accuracies(
        _decode_votes(vote_counts), vote_counts["count"].to_numpy()
    )

    distinct_count = texts.agg(F.approx_count_distinct("text")).first()[0]
    with_sample_key = texts.withColumn("turn", uniform("text") * distinct_count)
    sample = (
        with_sample_key.filter(F.col("turn") < settings.sample_rows)
        .distinct()
        .mapInArrow(
            partial(_build_examples, settings.buckets),
            "turn double, ballot binary, buckets array<int>, shares array<float>",
        )
        .orderBy("turn")
        .limit(settings.sample_rows)
        .toArrow()
    )
    weights = _fit_logistic_regression(
        sample, labellers.compute_posterior(_decode_votes(sample), accuracies), settings
    )
    return QualityScorer(dict(zip(labellers.LABELLERS, accuracies.tolist())), weights)


def _hash_features(words: TokenizedTexts, buckets: int) -> np.ndarray:
    """Return four hashed feature indices per word: the word, its shape, the shape bigram ending
    at it, and the log2-binned count of that word bigram within its text."""
    text_indices = lengths_to_parent_indices(words.per_text)
    shape_bytes = [
        _WORD_SHAPE_TABLE[words.spelling_bytes(position)] for position in (0, 1, -2, -1)
    ]
    shapes = combine_hashes([*shape_bytes, flatten_bytes(words.spellings)[1] > 3])[
        words.ids
    ]
    bigram_counts = labellers.count_occurrences_in_text(
        text_indices, words.ids, labellers.previous(words.ids, text_indices)
    )
    hashes = [
        words.spelling_hashes()[words.ids],
        shapes,
        combine_hashes([labellers.previous(shapes, text_indices), shapes]),
        mix64(np.minimum(np.log2(bigram_counts), 4)),
    ]
    return (np.stack(hashes) % buckets).astype(np.intp)


def _encode_votes(texts: pa.Array, words: TokenizedTexts) -> pa.Array:
    votes = labellers.apply_labellers(texts, words)
    return to_binary_array(votes, np.full(len(votes), votes.shape[1]))


def _decode_votes(table: pa.Table) -> np.ndarray:
    data, _ = flatten_bytes(table["ballot"].combine_chunks())
    return data.view(np.int8).reshape(-1, len(labellers.LABELLERS))


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _BATCH_TEXT_BYTES):
        words = split_words(batch["text"], lower=False)
        yield pa.record_batch({"ballot": _encode_votes(batch["text"], words)})


def _build_examples(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's votes and a sparse vector of feature counts, normalised by word count."""
    for batch in slice_batches(batches, "text", _BATCH_TEXT_BYTES):
        words = split_words(batch["text"], lower=False)
        flat_indices = lengths_to_parent_indices(
            words.per_text
        ) * buckets + _hash_features(words, buckets)
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        text_indices, feature_indices = np.divmod(flat_indices, buckets)
        lengths = np.bincount(text_indices, minlength=len(batch))
        columns = {
            "turn": batch["turn"],
            "ballot": _encode_votes(batch["text"], words),
            "buckets": to_list_array(feature_indices.astype(np.int32), lengths),
            "shares": to_list_array(
                (counts / words.per_text[text_indices]).astype(np.float32), lengths
            ),
        }
        yield pa.record_batch(columns)


def _fit_logistic_regression(
    sample: pa.Table, targets: np.ndarray, settings: ScorerSettings
) -> np.ndarray:
    """Fit logistic regression on soft labels, weighting each by its distance from 0.5."""
    feature_lists = sample["buckets"].combine_chunks()
    text_indices = lengths_to_parent_indices(feature_lists.value_lengths().to_numpy())
    feature_indices = feature_lists.flatten().to_numpy().astype(np.intp)
    feature_values = sample["shares"].combine_chunks().flatten().to_numpy()
    confidence = np.abs(2 * targets - 1) / max(len(targets), 1)
    weights = np.zeros(settings.buckets)
    optimiser = Adam([weights], rate=0.3, updates=settings.updates)
    for _ in range(settings.updates):
        probabilities = _sigmoid(
            np.bincount(
                text_indices, weights[feature_indices] * feature_values, len(targets)
            )
        )
        errors = (probabilities - targets) * confidence
        gradient = np.bincount(
            feature_indices, errors[text_indices] * feature_values, settings.buckets
        )
        optimiser.step([gradient + settings.shrinkage * weights])
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
