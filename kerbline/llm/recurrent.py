"""A bidirectional gated recurrent network (GRU) that labels every byte of short windows.

Each window is a column in an array of byte values, padded with ``PADDING``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kerbline.llm.descent import Adam
from kerbline.llm.words import lengths_to_parent_indices, lengths_to_positions

PADDING = 256

# Saturates the update gate, so that padding leaves the hidden state unchanged and gets no gradient.
_GATE_SATURATION_BIAS = 1e4


class GruNetwork(NamedTuple):
    """GRU weights. Directions are forward and backward; gates are update, reset and candidate."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    readout: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def split_into_windows(
    data: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into non-overlapping padded windows, and return them with their text indices."""
    windows_per_text = -(-lengths // width)
    text_indices = lengths_to_parent_indices(windows_per_text)
    remaining_bytes = (
        lengths[text_indices] - lengths_to_positions(windows_per_text) * width
    )
    windows = np.full((len(text_indices), width), PADDING, np.int16)
    windows[np.arange(width) < remaining_bytes[:, None]] = data
    return windows.T, text_indices


def init_network(num_labels: int, units: int, rng: np.random.Generator) -> GruNetwork:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, units**-0.5, shape).astype(np.float32)

    inputs = init_weights(2, 3, PADDING + 1, units) / 4
    inputs[:, 0, PADDING] = _GATE_SATURATION_BIAS
    bias = np.zeros((num_labels, 1), np.float32)
    return GruNetwork(
        inputs,
        init_weights(2, 3, units, units),
        init_weights(2, num_labels, units),
        bias,
    )


def predict_label_probabilities(network: GruNetwork, windows: np.ndarray) -> np.ndarray:
    """Return label probabilities indexed by position, label and window, with zeros for padding."""
    return _apply_output_layer(
        network,
        windows,
        [_run_direction(network, windows, direction) for direction in (0, 1)],
    )


def compute_gradients(
    network: GruNetwork, windows: np.ndarray, labels: np.ndarray
) -> GruNetwork:
    """Compute the gradients of the mean cross-entropy per byte by backpropagation through time."""
    steps_by_direction = [
        list(_run_direction(network, windows, direction)) for direction in (0, 1)
    ]
    byte_mask = windows != PADDING
    d_logits = _apply_output_layer(network, windows, steps_by_direction)
    d_logits[:, labels, np.arange(len(labels))] -= byte_mask
    d_logits /= byte_mask.sum()

    gradients = GruNetwork(*map(np.zeros_like, network))
    gradients.bias[:, 0] = d_logits.sum(axis=(0, 2))
    units = network.inputs.shape[-1]
    flat_indices = (
        windows.astype(np.intp)[:, :, None] * units + np.arange(units)
    ).ravel()
    for direction, steps in enumerate(steps_by_direction):
        d_inputs = np.empty((3, *windows.shape, units), d_logits.dtype)
        d_state = 0
        for position, step in reversed(steps):
            update, reset = step.gates
            gradients.readout[direction] += d_logits[position] @ step.after
            d_state = d_state + d_logits[position].T @ network.readout[direction]
            d_preactivations = d_inputs[:, position]
            d_preactivations[2] = d_state * (1 - update) * (1 - step.candidate**2)
            d_preactivations[1] = d_preactivations[2] * step.recalled
            d_preactivations[0] = d_state * (step.before - step.candidate)
            d_preactivations[:2] *= step.gates * (1 - step.gates)
            d_hidden_proj = d_preactivations.copy()
            d_hidden_proj[2] *= reset
            gradients.recurrent[direction] += step.before.T @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ network.recurrent[direction].mT
            ).sum(axis=0)
        for gate_gradient, d_gate in zip(gradients.inputs[direction], d_inputs):
            gate_gradient[:] = np.bincount(
                flat_indices, d_gate.ravel(), gate_gradient.size
            ).reshape(gate_gradient.shape)
    return gradients


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    updates: int,
    batch_size: int,
    seed: int,
) -> GruNetwork:
    """Fit a network to one label per window, using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    label_counts = np.bincount(labels)
    network = init_network(len(label_counts), units, rng)
    optimiser = Adam(network, rate=0.05, updates=updates)
    sampling_probabilities = 1 / (label_counts[labels] * len(label_counts))
    for batch_indices in rng.choice(
        len(labels), (updates, batch_size), p=sampling_probabilities
    ):
        optimiser.step(
            compute_gradients(network, windows[:, batch_indices], labels[batch_indices])
        )
    return network


def _run_direction(
    network: GruNetwork, windows: np.ndarray, direction: int
) -> Iterator[tuple[int, _Step]]:
    inputs = network.inputs[direction]
    recurrent = network.recurrent[direction]
    state = np.zeros((windows.shape[1], inputs.shape[-1]), inputs.dtype)
    for position in range(len(windows))[:: -1 if direction else 1]:
        input_proj = inputs.take(windows[position], axis=1)
        hidden_proj = state @ recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        _sigmoid_in_place(gates)
        candidate += gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        next_state = state - candidate
        next_state *= gates[0]
        next_state += candidate
        yield position, _Step(state, gates, hidden_proj[2], candidate, next_state)
        state = next_state


def _apply_output_layer(
    network: GruNetwork, windows: np.ndarray, steps_by_direction: list
) -> np.ndarray:
    scores = np.tile(network.bias, (len(windows), 1, windows.shape[1]))
    for readout, steps in zip(network.readout, steps_by_direction):
        for position, step in steps:
            scores[position] += readout @ step.after.T
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
