"""A bidirectional LSTM in NumPy for binary sequence labeling.

Sequences are concatenated into one matrix and processed together, longest first, so no padding
is needed and each time step is a single matrix multiplication across all sequences.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rotorlens.llm.ragged import (
    lengths_to_bounds,
    lengths_to_row_indices,
    concat_ranges,
)

_BATCH_SEQUENCES = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.02
_ADAM_DECAYS = 0.9, 0.99


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _build_step_schedules(lengths: np.ndarray) -> list[list[np.ndarray]]:
    """Return the row indices for each time step in the forward and backward directions, longest sequences first."""
    sequence_ids = lengths_to_row_indices(lengths)
    positions = concat_ranges(0, lengths)
    step_bounds = list(pairwise(lengths_to_bounds(np.bincount(positions)).tolist()))
    orders = (
        np.lexsort([-lengths[sequence_ids], time_steps])
        for time_steps in (positions, lengths[sequence_ids] - 1 - positions)
    )
    return [[order[start:end] for start, end in step_bounds] for order in orders]


class _StepCache(NamedTuple):
    rows: np.ndarray
    state: np.ndarray
    memory: np.ndarray
    gates: np.ndarray
    offer: np.ndarray
    squashed: np.ndarray


def _forward_pass(
    inputs: np.ndarray,
    w_recurrent: np.ndarray,
    schedule: list[np.ndarray],
    cache: list[_StepCache] | None,
) -> np.ndarray:
    """Return the hidden state for each row. `inputs` holds the precomputed input projections for the four gates."""
    hidden_size = len(w_recurrent)
    hidden_states = np.empty((len(inputs), hidden_size), inputs.dtype)
    hidden = cell = np.zeros((len(schedule[0]), hidden_size), inputs.dtype)
    for rows in schedule:
        hidden = hidden[: len(rows)]
        cell = cell[: len(rows)]
        preactivations = (
            (inputs[rows] + hidden @ w_recurrent)
            .reshape(len(rows), 4, hidden_size)
            .swapaxes(0, 1)
        )
        input_gate, forget_gate, output_gate = gates = _sigmoid(preactivations[:3])
        candidate = np.tanh(preactivations[3])
        next_cell = forget_gate * cell + input_gate * candidate
        cell_tanh = np.tanh(next_cell)
        if cache is not None:
            cache.append(_StepCache(rows, hidden, cell, gates, candidate, cell_tanh))
        hidden_states[rows] = hidden = output_gate * cell_tanh
        cell = next_cell
    return hidden_states


def _backward_pass(
    cache: list[_StepCache], w_recurrent: np.ndarray, grad_outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time and return the gradients for `_forward_pass`'s inputs and recurrent weights."""
    grad_inputs = np.empty(
        (len(grad_outputs), w_recurrent.shape[1]), grad_outputs.dtype
    )
    grad_recurrent = np.zeros_like(w_recurrent)
    grad_next = np.zeros((2, len(cache[0].rows), len(w_recurrent)), grad_outputs.dtype)
    for rows, hidden, cell, gates, candidate, cell_tanh in reversed(cache):
        input_gate, forget_gate, output_gate = gates
        grad_hidden = grad_outputs[rows] + grad_next[0, : len(rows)]
        grad_cell = grad_next[1, : len(rows)] + grad_hidden * output_gate * (
            1 - cell_tanh**2
        )
        grad_gates = (
            np.stack([grad_cell * candidate, grad_cell * cell, grad_hidden * cell_tanh])
            * gates
            * (1 - gates)
        )
        grad_inputs[rows] = grad_preactivations = np.hstack(
            [*grad_gates, grad_cell * input_gate * (1 - candidate**2)]
        )
        grad_recurrent += hidden.T @ grad_preactivations
        grad_next[:, : len(rows)] = (
            grad_preactivations @ w_recurrent.T,
            grad_cell * forget_gate,
        )
    return grad_inputs, grad_recurrent


@dataclass(frozen=True)
class BiLstm:
    """Bidirectional LSTM with per-direction input, bias, recurrent and output weights, followed by the output bias."""

    weights: tuple[np.ndarray, ...]

    @classmethod
    def untrained(
        cls, n_features: int, hidden_size: int, rng: np.random.Generator
    ) -> "BiLstm":
        """Initialize a model with small random weights and `hidden_size` units per direction."""
        shapes = (
            (2, n_features, 4 * hidden_size),
            (2, 4 * hidden_size),
            (2, hidden_size, 4 * hidden_size),
            (2, hidden_size),
            (1,),
        )
        return cls(
            tuple(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
        )

    def _forward(
        self, features: np.ndarray, lengths: np.ndarray, caches: Sequence
    ) -> tuple[np.ndarray, np.ndarray]:
        w_input, bias, w_recurrent, w_output, output_bias = self.weights
        schedules = enumerate(_build_step_schedules(lengths))
        hidden_states = [
            _forward_pass(
                features @ w_input[direction] + bias[direction],
                w_recurrent[direction],
                schedule,
                caches[direction],
            )
            for direction, schedule in schedules
        ]
        return (
            np.stack(hidden_states),
            hidden_states[0] @ w_output[0]
            + hidden_states[1] @ w_output[1]
            + output_bias,
        )

    def logits(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each row in concatenated sequences of the given lengths."""
        return (
            self._forward(features, lengths, (None, None))[1]
            if len(features)
            else np.zeros(0)
        )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as `weights`."""
        _, _, w_recurrent, w_output, _ = self.weights
        caches = [], []
        hidden_states, logits = self._forward(features, lengths, caches)
        grad_logits = (_sigmoid(logits) - labels) / len(labels)
        direction_grads = [
            _backward_pass(
                cache,
                w_recurrent[direction],
                np.outer(grad_logits, w_output[direction]),
            )
            for direction, cache in enumerate(caches)
        ]
        grad_inputs, grad_recurrent = map(np.stack, zip(*direction_grads, strict=True))
        return [
            features.T @ grad_inputs,
            grad_inputs.sum(axis=1),
            grad_recurrent,
            grad_logits @ hidden_states,
            grad_logits.sum(keepdims=True),
        ]

    def train(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        n_steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Update the weights in place with Adam on random mini-batches of non-empty (features, labels) sequences."""
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in self.weights] for _ in range(2)
        )
        beta1, beta2 = _ADAM_DECAYS
        for step in range(1, n_steps + 1):
            batch = [
                examples[index]
                for index in rng.integers(len(examples), size=_BATCH_SEQUENCES)
            ]
            features, labels = zip(*batch, strict=True)
            gradients = self.gradients(
                np.vstack(features),
                np.array(list(map(len, labels))),
                np.concatenate(labels),
            )
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / n_steps))
            for weight, gradient, first_moment, second_moment in zip(
                self.weights, gradients, first_moments, second_moments, strict=True
            ):
                first_moment += (1 - beta1) * (gradient - first_moment)
                second_moment += (1 - beta2) * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - beta1**step)
                    / (np.sqrt(second_moment / (1 - beta2**step)) + 1e-8)
                )
                weight -= learning_rate * (update + _WEIGHT_DECAY * weight)
