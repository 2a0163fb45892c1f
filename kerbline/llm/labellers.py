"""Labelling functions for text quality, and a label model that estimates their accuracies.

Individual functions can be noisy and have low coverage. Each abstains unless its condition matches,
and the conditions overlap, so accuracies can be estimated from agreement between them
(Ratner et al., "Data Programming", 2016).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.words import TokenizedTexts, combine_hashes, lengths_to_parent_indices

GOOD, BAD = 1, -1

# Accuracies start at an above-chance prior and are shrunk towards it by a few pseudo-counts.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.7, 4
_MAX_ITERATIONS, _SETTLED = 500, 1e-9


class TextMetrics(NamedTuple):
    """Per-text quality metrics. All but the first two are fractions of the words or lines."""

    words: np.ndarray
    ends_sentence: np.ndarray
    plain: np.ndarray
    short: np.ndarray
    shouted: np.ndarray
    decorated: np.ndarray
    letterless: np.ndarray
    repeated_words: np.ndarray
    repeated_pairs: np.ndarray
    repeated_lines: np.ndarray


LABELLERS = {
    "plain_prose": (GOOD, lambda m: (m.plain >= 0.8) & (m.repeated_pairs < 0.3)),
    "whole_sentences": (
        GOOD,
        lambda m: m.ends_sentence & (m.plain >= 0.7) & (m.repeated_lines < 0.3),
    ),
    "function_words": (GOOD, lambda m: (m.short >= 0.15) & (m.repeated_words < 0.8)),
    "no_words": (BAD, lambda m: m.words == 0),
    "few_plain_words": (BAD, lambda m: m.plain < 0.6),
    "no_function_words": (BAD, lambda m: (m.words >= 20) & (m.short < 0.05)),
    "shouting": (BAD, lambda m: m.shouted > 0.4),
    "symbol_runs": (BAD, lambda m: m.decorated > 0.3),
    "not_words": (BAD, lambda m: m.letterless > 0.3),
    "small_vocabulary": (BAD, lambda m: m.repeated_words > 0.8),
    "repeated_phrases": (BAD, lambda m: m.repeated_pairs > 0.5),
    "repeated_lines": (BAD, lambda m: m.repeated_lines > 0.5),
}


def apply_labellers(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return a (text, labeller) matrix of ``GOOD``, ``BAD`` or 0. ``words`` must preserve case."""
    metrics = _compute_text_metrics(texts, words)
    return np.column_stack(
        [vote * predicate(metrics) for vote, predicate in LABELLERS.values()]
    ).astype(np.int8)


def compute_posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return P(good) for each row of votes, assuming a uniform prior and independent errors."""
    return 1 / (1 + np.exp(-votes @ np.log(accuracies / (1 - accuracies))))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeller accuracies by EM over the distinct vote patterns and their counts."""
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_MAX_ITERATIONS):
        p_good = compute_posterior(votes, accuracies)[:, None]
        correct_votes = counts @ (
            (votes == GOOD) * p_good + (votes == BAD) * (1 - p_good)
        )
        prev_accuracies = accuracies
        accuracies = (correct_votes + _PRIOR_ACCURACY * _PRIOR_VOTES) / total_votes
        if np.abs(accuracies - prev_accuracies).max() < _SETTLED:
            break
    return accuracies


def previous(values: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the preceding word's value plus one, or 0 for the first word of each text."""
    return np.where(np.diff(text_indices, prepend=-1) == 0, np.roll(values, 1) + 1, 0)


def count_occurrences_in_text(
    text_indices: np.ndarray, *values: np.ndarray
) -> np.ndarray:
    """For each element, count the elements in the same text that have the same values."""
    group_ids = (
        pa.array(combine_hashes([text_indices, *values]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.bincount(group_ids)[group_ids]


def _compute_text_metrics(texts: pa.Array, words: TokenizedTexts) -> TextMetrics:
    text_indices = lengths_to_parent_indices(words.per_text)

    def mean_per_text(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        sizes = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        return np.bincount(text_indices, values, len(texts)) / sizes

    def match_ratio(pattern: str) -> np.ndarray:
        return mean_per_text(
            text_indices, _matches_regex(words.spellings, pattern)[words.ids]
        )

    def duplicate_ratio(text_indices: np.ndarray, *values: np.ndarray) -> np.ndarray:
        return mean_per_text(
            text_indices, 1 - 1 / count_occurrences_in_text(text_indices, *values)
        )

    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_text = pc.binary_length(lines.flatten()).to_numpy() > 1
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()[has_text]
    line_text_indices = lengths_to_parent_indices(lines.value_lengths().to_numpy())[
        has_text
    ]
    ends_sentence = words.per_text > 0
    last_word_ids = words.ids[np.cumsum(words.per_text)[ends_sentence] - 1]
    ends_sentence[words.per_text > 0] = _matches_regex(
        words.spellings.take(last_word_ids), r"\pL[.?!]$"
    )
    return TextMetrics(
        words=words.per_text,
        ends_sentence=ends_sentence,
        plain=match_ratio(r"^\pP?\pL[\p{Ll}\p{Lo}\pM'’-]*\pP?$"),
        short=match_ratio(r"^\pL\p{Ll}?\p{Ll}?$"),
        shouted=match_ratio(r"^\p{Lu}{2,}\PL*$"),
        decorated=match_ratio(r"[\pP\pS]{2}$"),
        letterless=match_ratio(r"^\PL*$"),
        repeated_words=duplicate_ratio(text_indices, words.ids),
        repeated_pairs=duplicate_ratio(
            text_indices, words.ids, previous(words.ids, text_indices)
        ),
        repeated_lines=duplicate_ratio(line_text_indices, line_ids),
    )


def _matches_regex(values: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(values, pattern).to_numpy(zero_copy_only=False)
