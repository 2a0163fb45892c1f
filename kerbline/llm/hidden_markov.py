"""Batched forward-backward and Baum-Welch routines for a hidden Markov model.

Sequences are passed as a flat array of symbols plus an array of lengths. They are packed time-major,
longest first, so each time step is one matrix product over the sequences that are still active.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from kerbline.llm.words import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    lengths_to_positions,
)


class Tables(NamedTuple):
    """Probabilities or expected counts of initial states, transitions and emissions."""

    starts: np.ndarray  # (state,)
    moves: np.ndarray  # (from_state, to_state)
    emissions: np.ndarray  # (symbol, state)

    def stacked(self) -> np.ndarray:
        return np.vstack(self)

    @classmethod
    def unstack(cls, matrix: np.ndarray) -> "Tables":
        states = matrix.shape[1]
        return cls(matrix[0], matrix[1 : states + 1], matrix[states + 1 :])


def init_model(frequencies: np.ndarray, states: int, seed: int) -> Tables:
    """Initialise with a self-transition bias and randomly perturbed symbol frequencies per state."""
    noise = np.random.default_rng(seed).lognormal(size=(len(frequencies), states))
    transitions = np.ones((states, states)) + 4 * states * np.eye(states)
    return _normalise_tables(
        Tables(np.ones(states), transitions, frequencies[:, None] * noise)
    )


def reestimate_model(counts: Tables, frequencies: np.ndarray) -> Tables:
    """Run the Baum-Welch M-step, with smoothing so that no sequence has zero probability.

    The emission prior totals one pseudo-count per symbol, distributed in proportion to the corpus
    frequencies and split evenly across the states.
    """
    n_symbols, states = counts.emissions.shape
    prior = frequencies[:, None] / frequencies.sum() * n_symbols / states
    return _normalise_tables(
        Tables(counts.starts + 1, counts.moves + 1, counts.emissions + prior)
    )


def compute_log10_likelihoods(
    model: Tables, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each sequence's exact log10 likelihood, marginalised over all state paths."""
    packed, steps, packed_indices = _pack_sequences(symbols, lengths)
    scales = np.empty(len(packed))
    for step, _, scale in _forward(model, packed, steps):
        scales[step] = scale
    return np.bincount(
        lengths_to_parent_indices(lengths),
        np.log10(scales)[packed_indices],
        len(lengths),
    )


def compute_expected_counts(
    model: Tables, symbols: np.ndarray, lengths: np.ndarray
) -> Tables:
    """Run the Baum-Welch E-step using the scaled forward-backward algorithm."""
    packed, steps, _ = _pack_sequences(symbols, lengths)
    n_symbols, states = model.emissions.shape
    posteriors = np.empty((len(packed), states))
    scales = np.empty(len(packed))
    for step, posterior, scale in _forward(model, packed, steps):
        posteriors[step], scales[step] = posterior, scale
    transitions = np.zeros((states, states))
    backward_message = np.zeros((0, states))
    for step in reversed(steps):
        posterior = posteriors[step]
        transitions += posterior[: len(backward_message)].T @ backward_message
        beta = np.ones_like(posterior)
        beta[: len(backward_message)] = backward_message @ model.moves.T
        posterior *= beta
        backward_message = (
            model.emissions.take(packed[step], axis=0) * beta / scales[step, None]
        )
    emissions = [
        np.bincount(packed, posteriors[:, state], n_symbols) for state in range(states)
    ]
    return Tables(
        posteriors[steps[0]].sum(axis=0),
        transitions * model.moves,
        np.stack(emissions, axis=1),
    )


def _normalise_tables(weights: Tables) -> Tables:
    return Tables(
        weights.starts / weights.starts.sum(),
        weights.moves / weights.moves.sum(axis=1, keepdims=True),
        weights.emissions / weights.emissions.sum(axis=0),
    )


def _pack_sequences(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[slice], np.ndarray]:
    """Return the symbols in time-major order, a slice per time step and each symbol's packed index."""
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    packed_indices = step_offsets[lengths_to_positions(lengths)] + np.repeat(
        length_ranks, lengths
    )
    packed = np.empty(len(symbols), np.intp)
    packed[packed_indices] = symbols
    return (
        packed,
        [slice(*bounds) for bounds in pairwise(step_offsets.tolist())],
        packed_indices,
    )


def _forward(
    model: Tables, packed: np.ndarray, steps: list[slice]
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each time step's slice, P(state | symbols so far) and P(symbol | earlier symbols)."""
    prior = model.starts[None]
    ones = np.ones(len(model.starts))
    for step in steps:
        alpha = model.emissions.take(packed[step], axis=0)
        alpha *= prior[: len(alpha)]
        scale = alpha @ ones
        alpha /= scale[:, None]
        prior = alpha @ model.moves
        yield step, alpha, scale
