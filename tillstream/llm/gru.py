"""A bidirectional gated recurrent unit (GRU) network for byte-level sequence labelling.

Both directions are computed together: an axis of length 2 holds the forward and backward directions.
An axis of length 3 holds the update gate, the reset gate and the candidate state.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_VOCAB_SIZE = PADDING + 1
# Saturates the update gate so that padding leaves the hidden state unchanged.
_PADDING_GATE_BIAS = 1e4


class StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation."""

    state: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray


class Network(NamedTuple):
    """The network's weights, or their gradients."""

    inputs: np.ndarray  # (gate, direction * vocab, hidden)
    recurrent: np.ndarray  # (gate, direction, hidden, hidden)
    outputs: np.ndarray  # (direction, class, hidden)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def random(
        cls, n_hidden: int, n_classes: int, rng: np.random.Generator
    ) -> "Network":
        """Create a network with randomly initialized weights."""
        shapes = (
            (3, 2 * _VOCAB_SIZE, n_hidden),
            (3, 2, n_hidden, n_hidden),
            (2, n_classes, n_hidden),
            (n_classes, 1),
        )
        network = cls(
            *(
                rng.standard_normal(shape, np.float32) / n_hidden**0.5
                for shape in shapes
            )
        )
        network.inputs[0, PADDING::_VOCAB_SIZE] = _PADDING_GATE_BIAS
        return network

    def probabilities(self, input_ids: np.ndarray) -> np.ndarray:
        """Predict probabilities of shape (time, class, batch) for ``input_ids`` of shape (time, batch)."""
        logits = np.stack(
            [
                self.outputs @ step.state.mT
                for step in self._steps(_bidirectional_indices(input_ids))
            ]
        )
        return self._softmax(logits)

    def gradients(self, input_ids: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean per-position cross-entropy using backpropagation through time."""
        indices = _bidirectional_indices(input_ids)
        steps = list(self._steps(indices))
        states = np.stack([step.state for step in steps])
        prev_states = np.concatenate((np.zeros_like(states[:1]), states[:-1]))

        errors = self._softmax(self.outputs @ states.mT)
        errors[:, labels, np.arange(len(labels))] -= 1
        valid_mask = input_ids != PADDING
        errors *= valid_mask[:, None] / valid_mask.sum()
        d_logits = np.stack((errors, errors[::-1]), axis=1)
        d_states = d_logits.mT @ self.outputs

        d_inputs = np.empty((len(steps), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state_next = 0
        for t, (_, update, reset, candidate, hidden_proj) in reversed(
            list(enumerate(steps))
        ):
            d_state = d_state_next + d_states[t]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (prev_states[t] - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_inputs[t] = d_hidden_proj = np.stack((d_update, d_reset, d_candidate))
            d_hidden_proj[2] *= reset
            d_recurrent += prev_states[t].mT @ d_hidden_proj
            d_state_next = d_state * update + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=0
            )

        unique_indices = np.unique(indices)
        d_embeddings = np.zeros_like(self.inputs)
        one_hot = (unique_indices[:, None] == indices.ravel()).astype(states.dtype)
        d_embeddings[:, unique_indices] = one_hot @ d_inputs.swapaxes(0, 1).reshape(
            3, indices.size, -1
        )
        return Network(
            d_embeddings,
            d_recurrent,
            (d_logits @ states).sum(axis=0),
            errors.sum(axis=(0, 2))[:, None],
        )

    def _steps(self, indices: np.ndarray) -> Iterator[StepCache]:
        state = np.zeros((*indices.shape[1:], self.inputs.shape[-1]), self.inputs.dtype)
        for step_indices in indices:
            gate_inputs = self.inputs.take(step_indices, axis=1)
            hidden_proj = state @ self.recurrent
            gate_inputs[:2] += hidden_proj[:2]
            update, reset = _sigmoid_in_place(gate_inputs[:2])
            candidate = np.tanh(gate_inputs[2] + reset * hidden_proj[2])
            state = candidate + update * (state - candidate)
            yield StepCache(state, update, reset, candidate, hidden_proj[2])

    def _softmax(self, direction_logits: np.ndarray) -> np.ndarray:
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    input_ids: np.ndarray,
    labels: np.ndarray,
    n_hidden: int,
    n_steps: int,
    batch_size: int = 64,
    lr: float = 0.03,
) -> Network:
    """Train a network with Adam on ``input_ids`` (one sequence per column) and zero-based class ``labels``.

    Sampling is class-balanced, and the learning rate decays linearly to zero.
    """
    rng = np.random.default_rng(0)
    class_sizes = np.bincount(labels)
    network = Network.random(n_hidden, len(class_sizes), rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    batches = rng.choice(
        len(labels),
        (n_steps, batch_size),
        p=1 / (class_sizes[labels] * len(class_sizes)),
    )
    for step, batch in enumerate(batches, start=1):
        gradients = network.gradients(input_ids[:, batch], labels[batch])
        step_size = (
            lr * (1 - (step - 1) / n_steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _bidirectional_indices(input_ids: np.ndarray) -> np.ndarray:
    """Return indices into the input embedding table, with shape (time, direction, batch)."""
    return np.stack((input_ids, input_ids[::-1] + _VOCAB_SIZE), axis=1).astype(np.intp)


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values
