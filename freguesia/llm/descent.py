"""Full-batch gradient descent for small convex models."""

from collections.abc import Callable

import numpy as np


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    n_steps: int,
    step_size: float,
) -> np.ndarray:
    """Run ``n_steps`` of Adam (Kingma and Ba, 2015), decaying the learning rate linearly from ``step_size`` to 0."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights = weights - step_size * (1 - (step - 1) / n_steps) * direction
    return weights
