"""Multinomial logistic regression over local or distributed blocks of examples.

The solver proposes coefficients, each block computes partial sums of the loss and its derivatives,
and the solver updates from their total. The result is therefore independent of partitioning.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Serialise this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_LOSS_IMPROVEMENT = 1e-9
_MIN_STEP = 1e-6
_MAX_UPDATE_SIZE = 3.0
# Keeps steps finite along directions with zero curvature, which the data does not constrain.
_DAMPING = 1e-5


@dataclass
class Block:
    """A batch of sparse examples, stored as feature indices (``slots``) and their ``values``."""

    slots: np.ndarray
    values: np.ndarray
    classes: np.ndarray
    weights: np.ndarray

    @staticmethod
    def of(examples: pd.DataFrame, label: str, design: dict) -> "Block":
        """Encode examples using the ``scales``, ``categories`` and ``labels`` in ``design``.

        An unseen category sets no indicator, and an unseen label matches no class.
        """
        indices = [np.zeros(len(examples), int)]
        values = [np.ones(len(examples))]
        for name, (centre, scale) in design["scales"].items():
            indices.append(np.full(len(examples), len(indices)))
            values.append((examples[name].to_numpy(float) - centre) / (scale or np.inf))
        offset = len(indices)
        for name, categories in design["categories"].items():
            codes = pd.Index(categories).get_indexer(examples[name])
            indices.append(np.where(codes < 0, 0, offset + codes))
            values.append(codes >= 0)
            offset += len(categories)
        classes = pd.Index(design["labels"]).get_indexer(examples[label])
        return Block(
            np.array(indices), np.array(values), classes, examples["weight"].to_numpy()
        )

    def scores(self, coefs: np.ndarray) -> np.ndarray:
        return sum(
            coefs[:, indices] * values
            for indices, values in zip(self.slots, self.values)
        )

    def hits(self, coefs: np.ndarray) -> int:
        """Return the total weight of correct predictions. Near ties resolve to the first class."""
        return int(
            self.weights[
                self.scores(coefs).round(6).argmax(axis=0) == self.classes
            ].sum()
        )

    def sums(self, coefs: np.ndarray) -> np.ndarray:
        """Return the total weight, log loss, gradient and Hessian diagonal as one flat array."""
        log_probs = self.scores(coefs)
        log_probs -= log_probs.max(axis=0)
        log_probs -= np.log(np.exp(log_probs).sum(axis=0))
        probs = np.exp(log_probs)
        targets = np.arange(len(coefs))[:, None] == self.classes
        residuals = self.weights * (probs - targets)
        curvatures = self.weights * probs * (1 - probs)
        totals = [
            np.bincount(
                self.slots.ravel(), (class_factors * values).ravel(), coefs.shape[1]
            )
            for factors, values in (
                (residuals, self.values),
                (curvatures, self.values**2),
            )
            for class_factors in factors
        ]
        return np.concatenate(
            [[self.weights.sum(), -(self.weights * log_probs)[targets].sum()], *totals]
        )


@dataclass
class Solver:
    """L-BFGS, preconditioned by the Hessian diagonal, with a step-halving line search.

    ``trial`` holds the next coefficients to evaluate, and ``point`` the best ones so far.
    """

    trial: np.ndarray
    iterations_left: int
    point: np.ndarray | None = None
    gradient: np.ndarray | None = None
    loss: float = np.inf
    step: float = 1.0
    is_done: bool = False
    history: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    @staticmethod
    def of(design: dict, max_iterations: int) -> "Solver":
        num_terms = (
            1 + len(design["scales"]) + sum(map(len, design["categories"].values()))
        )
        return Solver(np.zeros((len(design["labels"]), num_terms)), max_iterations)

    def advance(self, sums: np.ndarray) -> None:
        """Choose the next ``trial``, given the total of ``Block.sums`` at the current one."""
        loss = abs(sums[1] / sums[0])
        gradient, hessian_diag = (sums[2:] / sums[0]).reshape(2, *self.trial.shape)
        if self.point is not None:
            coef_delta = self.trial - self.point
            grad_delta = gradient - self.gradient
            if not loss <= self.loss + 1e-4 * np.vdot(self.gradient, coef_delta):
                self.trial, self.step = self.point + coef_delta / 2, self.step / 2
                self.is_done = self.step < _MIN_STEP
                return
            if np.vdot(coef_delta, grad_delta) > 0:
                self.history.append((coef_delta, grad_delta))
            self.iterations_left -= 1
        self.is_done = (
            self.iterations_left <= 0 or self.loss - loss < _MIN_LOSS_IMPROVEMENT
        )
        self.point, self.gradient, self.loss, self.step = (
            self.trial,
            gradient,
            loss,
            1.0,
        )
        direction = apply_inverse_hessian(
            gradient, hessian_diag + _DAMPING, self.history
        )
        self.trial = self.point - direction * _MAX_UPDATE_SIZE / max(
            np.abs(direction).max(), _MAX_UPDATE_SIZE
        )


def apply_inverse_hessian(
    gradient: np.ndarray,
    hessian_diag: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Multiply the gradient by the L-BFGS approximation of the inverse Hessian (Nocedal, 1980)."""
    direction, alphas = gradient.copy(), []
    for coef_delta, grad_delta in reversed(history):
        alphas.append(np.vdot(coef_delta, direction) / np.vdot(coef_delta, grad_delta))
        direction -= alphas[-1] * grad_delta
    direction /= hessian_diag
    if history:
        coef_delta, grad_delta = history[-1]
        direction *= np.vdot(coef_delta, grad_delta) / np.vdot(
            grad_delta, grad_delta / hessian_diag
        )
    for coef_delta, grad_delta in history:
        direction += (
            alphas.pop()
            - np.vdot(grad_delta, direction) / np.vdot(coef_delta, grad_delta)
        ) * coef_delta
    return direction
