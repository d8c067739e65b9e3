"""Limited-memory BFGS (Liu and Nocedal, 1989), for models that MLlib has no trainer for."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 12


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_weights: int,
    l2_penalty: float,
    max_steps: int,
) -> np.ndarray:
    """Return the weights that minimize a loss plus ``l2_penalty / 2`` times their squared L2 norm.

    ``objective`` returns the loss and its gradient.
    """

    def evaluate_regularized(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(weights)
        return (
            loss + l2_penalty / 2 * weights @ weights,
            gradient + l2_penalty * weights,
        )

    weights, history = np.zeros(num_weights), deque(maxlen=_HISTORY_SIZE)
    loss, gradient = evaluate_regularized(weights)
    for _ in range(max_steps):
        step = _compute_search_direction(gradient, history)
        while (expected_decrease := -step @ gradient) > 1e-6 * max(1.0, loss):
            next_loss, next_gradient = evaluate_regularized(weights + step)
            if next_loss <= loss - 1e-4 * expected_decrease:
                break
            step = step / 2
        else:
            break
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        weights, loss, gradient = weights + step, next_loss, next_gradient
    return weights


def _compute_search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the approximate inverse Hessian to the negative gradient (two-loop recursion)."""
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - grad_diff @ direction / (step @ grad_diff)
        )
    return direction
