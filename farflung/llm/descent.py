"""Gradient descent for small models trained on a bounded sample."""

from collections.abc import Callable

import numpy as np

_BETA1 = 0.8
_BETA2 = 0.95


def minimise(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    n_steps: int,
    lr: float,
) -> np.ndarray:
    """Return the weights after ``n_steps`` of Adam (Kingma and Ba, 2015), decaying ``lr`` linearly to 0."""
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, n_steps + 1):
        grad = grad_fn(weights)
        first_moment += (1 - _BETA1) * (grad - first_moment)
        second_moment += (1 - _BETA2) * (grad * grad - second_moment)
        direction = (
            first_moment
            / (1 - _BETA1**step)
            / (np.sqrt(second_moment / (1 - _BETA2**step)) + 1e-8)
        )
        weights -= lr * (1 - (step - 1) / n_steps) * direction
    return weights
