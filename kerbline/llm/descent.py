"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Sequence

import numpy as np

# The beta1, beta2 and epsilon defaults recommended by Kingma and Ba (2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


class Adam:
    """In-place Adam optimiser whose learning rate decays linearly to zero over ``updates`` steps."""

    def __init__(self, weights: Sequence[np.ndarray], rate: float, updates: int):
        self._moments = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._rates = enumerate(
            np.linspace(rate, 0, updates, endpoint=False).tolist(), start=1
        )

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        timestep, learning_rate = next(self._rates)
        learning_rate *= (1 - _SQUARE_DECAY**timestep) ** 0.5 / (
            1 - _MEAN_DECAY**timestep
        )
        for (weights, first_moment, second_moment), gradient in zip(
            self._moments, gradients, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            weights -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
            )
