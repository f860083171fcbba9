"""A NumPy implementation of a bidirectional LSTM for sequence labelling.

Sequences are concatenated, with sequence ``i`` in rows ``bounds[i]:bounds[i + 1]``. Each time step
advances all sequences that are still active, so no padding or truncation is needed.
"""

from collections.abc import Iterator

import numpy as np

from deedwright.llm.batches import lengths_to_bounds, concat_ranges
from deedwright.llm.numerics import Adam, sigmoid

_DIRECTIONS = ("forward", "backward")


class BiLstm:
    """A dense layer feeding forward and backward LSTMs, with a sigmoid output over all three."""

    def __init__(
        self,
        num_features: int,
        width: int,
        hidden_size: int,
        seed: int,
        dtype=np.float32,
    ) -> None:
        rng = np.random.default_rng(seed)
        weights = {
            "dense": rng.normal(0, 0.1, (num_features, width)),
            "dense_bias": np.zeros(width),
            "output": rng.normal(0, 0.1, width + 2 * hidden_size),
            "output_bias": np.zeros(1),
        }
        for direction in _DIRECTIONS:
            weights[f"{direction}_input"] = rng.normal(
                0, width**-0.5, (width, 4 * hidden_size)
            )
            weights[f"{direction}_state"] = rng.normal(
                0, 0.5 * hidden_size**-0.5, (hidden_size, 4 * hidden_size)
            )
            # Gate order: input, forget, output, candidate. A positive forget bias retains state.
            weights[f"{direction}_bias"] = np.repeat([0.0, 2.0, 0.0, 0.0], hidden_size)
        self.weights = {name: value.astype(dtype) for name, value in weights.items()}

    def predict(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._forward(features, bounds, None)[0]

    def fit(
        self,
        features: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        epochs: int,
        seed: int,
        batch_size: int = 32,
        rate: float = 0.02,
        weight_decay: float = 1e-4,
    ) -> None:
        """Minimise cross-entropy with Adam, batching sequences of similar length together."""
        rng = np.random.default_rng(seed)
        optimiser = Adam(self.weights)
        lengths = np.diff(bounds)
        for epoch in range(epochs):
            order = np.argsort(lengths * rng.uniform(0.5, 1.5, len(lengths)))
            for start in rng.permutation(np.arange(0, len(order), batch_size)):
                batch = order[start : start + batch_size]
                rows = concat_ranges(bounds[batch], lengths[batch])
                gradients = self.gradients(
                    features[rows], lengths_to_bounds(lengths[batch]), labels[rows]
                )
                gradients["dense"] += weight_decay * self.weights["dense"]
                optimiser.step(gradients, rate * (1 - epoch / epochs))

    def gradients(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy using backpropagation through time."""
        tapes: dict[str, list] = {direction: [] for direction in _DIRECTIONS}
        probabilities, activations = self._forward(features, bounds, tapes)
        d_logits = (probabilities - labels.astype(activations.dtype)) / max(
            len(labels), 1
        )
        gradients = {
            "output": d_logits @ activations,
            "output_bias": d_logits.sum(keepdims=True),
        }

        width = len(self.weights["dense_bias"])
        hidden_size = len(self.weights["forward_state"])
        dense = activations[:, :width]
        d_activations = np.outer(d_logits, self.weights["output"])
        d_dense, *d_states = np.split(
            d_activations, [width, width + hidden_size], axis=1
        )
        for direction, d_state in zip(_DIRECTIONS, d_states):
            d_gates, gradients[f"{direction}_state"] = self._unroll(
                direction, tapes[direction], d_state
            )
            gradients[f"{direction}_input"], gradients[f"{direction}_bias"] = (
                dense.T @ d_gates,
                d_gates.sum(0),
            )
            d_dense = d_dense + d_gates @ self.weights[f"{direction}_input"].T
        d_dense *= 1 - dense**2
        return gradients | {"dense": features.T @ d_dense, "dense_bias": d_dense.sum(0)}

    def _forward(
        self, features: np.ndarray, bounds: np.ndarray, tapes: dict[str, list] | None
    ) -> tuple[np.ndarray, np.ndarray]:
        dense = np.tanh(features @ self.weights["dense"] + self.weights["dense_bias"])
        states = [
            self._run(direction, dense, bounds, tapes) for direction in _DIRECTIONS
        ]
        activations = np.hstack([dense, *states])
        return (
            sigmoid(activations @ self.weights["output"] + self.weights["output_bias"]),
            activations,
        )

    def _run(
        self,
        direction: str,
        dense: np.ndarray,
        bounds: np.ndarray,
        tapes: dict[str, list] | None,
    ) -> np.ndarray:
        recurrent = self.weights[f"{direction}_state"]
        inputs = (
            dense @ self.weights[f"{direction}_input"]
            + self.weights[f"{direction}_bias"]
        )
        states = np.zeros((len(dense), len(recurrent)), dense.dtype)
        state = cell = np.zeros((len(bounds) - 1, len(recurrent)), dense.dtype)
        for rows in _iter_time_steps(bounds, backward=direction == "backward"):
            prev_state = state[: len(rows)]
            prev_cell = cell[: len(rows)]
            gates = (
                (inputs[rows] + prev_state @ recurrent)
                .reshape(len(rows), 4, -1)
                .swapaxes(0, 1)
            )
            (in_gate, forget_gate, out_gate), candidate = sigmoid(gates[:3]), np.tanh(
                gates[3]
            )
            cell = forget_gate * prev_cell + in_gate * candidate
            cell_tanh = np.tanh(cell)
            states[rows] = state = out_gate * cell_tanh
            if tapes is not None:
                step = (
                    rows,
                    prev_state,
                    prev_cell,
                    in_gate,
                    forget_gate,
                    out_gate,
                    candidate,
                    cell_tanh,
                )
                tapes[direction].append(step)
        return states

    def _unroll(
        self, direction: str, tape: list, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        recurrent = self.weights[f"{direction}_state"]
        d_gates = np.zeros((len(d_states), recurrent.shape[1]), recurrent.dtype)
        prev_states = np.zeros_like(d_states)
        d_state_next = np.zeros_like(d_states)
        d_cell_next = np.zeros_like(d_states)
        for (
            rows,
            prev_state,
            prev_cell,
            in_gate,
            forget_gate,
            out_gate,
            candidate,
            cell_tanh,
        ) in reversed(tape):
            active = slice(len(rows))
            d_state = d_states[rows] + d_state_next[active]
            d_cell = d_state * out_gate * (1 - cell_tanh**2) + d_cell_next[active]
            d_gates[rows] = d_step_gates = np.hstack(
                [
                    d_cell * candidate * in_gate * (1 - in_gate),
                    d_cell * prev_cell * forget_gate * (1 - forget_gate),
                    d_state * cell_tanh * out_gate * (1 - out_gate),
                    d_cell * in_gate * (1 - candidate**2),
                ]
            )
            d_state_next[active], d_cell_next[active] = (
                d_step_gates @ recurrent.T,
                d_cell * forget_gate,
            )
            prev_states[rows] = prev_state
        return d_gates, prev_states.T @ d_gates


def _iter_time_steps(bounds: np.ndarray, backward: bool) -> Iterator[np.ndarray]:
    """Yield row indices per time step, longest sequence first so active sequences form a prefix."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    start_rows, stride = (bounds[order + 1] - 1, -1) if backward else (bounds[order], 1)
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for step, count in enumerate(active_counts):
        yield start_rows[:count] + stride * step
