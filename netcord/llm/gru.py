"""A small bidirectional GRU (gated recurrent unit) network for per-byte classification."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

PADDING = 256
VOCAB_SIZE = 257
LEARNING_RATE = 0.03

_RESET, _KEEP, _CANDIDATE = range(3)


class ByteTagger:
    """Bidirectional GRU that classifies each byte in a batch of windows.

    Inputs are arrays of byte values with shape (step, window), right-padded with `PADDING`. Both
    directions are computed together in arrays of shape (gate, direction, window, unit).
    """

    def __init__(self, classes: int, units: int, random: np.random.Generator):
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.inputs = init_weights(0.3, 3, 2 * VOCAB_SIZE, units)
        self.recurrent = init_weights(0.5 / np.sqrt(units), 3, 2, units, units)
        self.output = init_weights(0.1, 2, classes, units)
        self.bias = np.zeros((classes, 1), np.float32)
        # Saturate the update gate on padding so it preserves the hidden state and gets no gradient.
        self.inputs[_KEEP, [PADDING, VOCAB_SIZE + PADDING]] = 1e4

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (class, step, window), with 0 at padded positions."""
        return self._classify(self._read(_bidirectional_indices(windows))) * (
            windows != PADDING
        )

    def train(
        self, next_batch: Callable[[], tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train on (windows, labels) batches using Adam with linear learning rate decay."""
        first_moments = [np.zeros_like(parameter) for parameter in self.parameters]
        second_moments = [np.zeros_like(parameter) for parameter in self.parameters]
        for step in range(1, steps + 1):
            learning_rate = LEARNING_RATE * (1 - (step - 1) / steps)
            learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            gradients = self.gradients(*next_batch())
            for weights, gradient, m, v in zip(
                self.parameters, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                weights -= learning_rate * m / (np.sqrt(v) + 1e-7)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        input_ids = _bidirectional_indices(windows)
        cache = []
        states = self._read(input_ids, cache)
        classes, units = self.output.shape[1:]

        d_logits = self._classify(states)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        valid_mask = windows != PADDING
        d_logits *= valid_mask / valid_mask.sum()
        d_directional_logits = np.stack([d_logits, d_logits[:, ::-1]])
        d_states = d_directional_logits.transpose(2, 0, 3, 1) @ self.output

        d_inputs, d_hidden_proj = np.empty(
            (2, 3, 2, *windows.shape, units), states.dtype
        )
        recurrent_t = self.recurrent.swapaxes(2, 3).copy()
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(windows))):
            (reset, update, candidate), hidden_proj = cache[step]
            d_state += d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (states[step] - candidate) * 2 * update * (1 - update)
            d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
            d_inputs[:, :, step] = d_reset, d_update, d_candidate
            d_hidden_proj[:, :, step] = d_reset, d_update, d_candidate * reset
            d_state = d_state * update + (d_hidden_proj[:, :, step] @ recurrent_t).sum(
                axis=0
            )

        prev_states, next_states = (
            s.swapaxes(0, 1).reshape(2, -1, units) for s in (states[:-1], states[1:])
        )
        flat_indices = (
            input_ids.swapaxes(0, 1)[..., None] * units + np.arange(units)
        ).ravel()
        d_embeddings = [
            np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
            for d_gate in d_inputs
        ]
        return [
            np.reshape(d_embeddings, self.inputs.shape),
            prev_states.swapaxes(1, 2) @ d_hidden_proj.reshape(3, 2, -1, units),
            d_directional_logits.reshape(2, classes, -1) @ next_states,
            d_logits.sum(axis=(1, 2))[:, None],
        ]

    def _read(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass, returning the initial hidden state and the one after each step."""
        steps, directions, batch_size = input_ids.shape
        states = np.empty(
            (steps + 1, directions, batch_size, self.inputs.shape[2]), self.inputs.dtype
        )
        states[0] = 0
        for step_ids, state, next_state in zip(input_ids, states, states[1:]):
            activations = self.inputs.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is much faster to compute.
            gates = activations[:_CANDIDATE]
            candidate = activations[_CANDIDATE]
            gates += hidden_proj[:_CANDIDATE]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.subtract(state, candidate, out=next_state)
            next_state *= gates[_KEEP]
            next_state += candidate
            if cache is not None:
                cache.append((activations, hidden_proj[_CANDIDATE]))
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        directional_logits = self.output @ states[1:].swapaxes(2, 3)
        logits = directional_logits[:, 0] + directional_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).swapaxes(0, 1)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return input embedding indices with shape (step, direction, window)."""
    return np.stack([windows, windows[::-1] + VOCAB_SIZE], axis=1).astype(np.intp)
