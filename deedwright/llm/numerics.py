"""Numerical helpers shared by several operators."""

from collections.abc import Callable, Mapping
from math import exp, lgamma, log

import numpy as np


def bisect(predicate: Callable[[float], bool], low: float, high: float) -> float:
    """Return the smallest value in range satisfying a monotone predicate, or ``high`` if none."""
    if predicate(low):
        return low
    for _ in range(64):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the CDF from the power series of the regularised lower incomplete gamma function."""
    if value <= 0:
        return 0.0
    shape, half = dof / 2, value / 2
    terms = range(int(value) + 100)
    return sum(
        exp((shape + n) * log(half) - half - lgamma(shape + n + 1)) for n in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse CDF of a chi-square distribution with ``dof`` degrees of freedom."""
    return bisect(lambda x: chi_square_cdf(x, dof) >= probability, 0.0, 4.0 * dof + 100)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Mapping[str, np.ndarray]) -> None:
        self.parameters = parameters
        self.means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self.squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }
        self.steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment = self.means[name]
            second_moment = self.squares[name]
            parameter = self.parameters[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-10)
