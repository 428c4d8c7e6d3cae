"""Bidirectional GRU for per-byte sequence labelling, trained with backpropagation through time.

Windows are batched as the columns of a byte matrix, so each time step processes all of them. Both directions are
stacked in one array: weights are indexed ``[gate, direction, ...]``, with gates ordered update, reset, candidate.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Right-pads short windows; this byte never occurs in UTF-8. Its input weights are fixed at 0, so it preserves the
# backward direction's zero initial state and padding never affects the results.
PAD = 255
DIRECTION_ROW_OFFSETS = np.array([[0], [256]])


class ByteGru(NamedTuple):
    """GRU parameters. ``inputs`` fuses embedding, input weights and bias into one row per direction and byte value."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, n_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialize small random weights, with update gate biases ranging from short-term to long-term memory."""
        inputs = rng.normal(0, 0.1, (3, 2, 256, hidden_size))
        inputs[0] += np.linspace(-1, 1.5, hidden_size)
        inputs[:, :, PAD] = 0
        weights = (
            inputs.reshape(3, -1, hidden_size),
            rng.normal(0, 0.5 * hidden_size**-0.5, (3, 2, hidden_size, hidden_size)),
            rng.normal(0, hidden_size**-0.5, (2, n_labels, hidden_size)),
            np.zeros((n_labels, 1)),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities ``[position, label, window]`` for ``windows[position, window]``, with 0 at padding."""
        return self._softmax(
            (state for *_, state in self._steps(_input_row_indices(windows))), windows
        )

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute the gradient of the mean per-byte cross-entropy, using the window's label as each byte's target."""
        row_indices = _input_row_indices(windows)
        gates, hidden_proj, candidates, states = map(
            np.array, zip(*self._steps(row_indices))
        )
        valid_mask = windows != PAD
        d_logits = self._softmax(states, windows)
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= valid_mask.sum()
        d_per_direction = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_per_direction.swapaxes(2, 3) @ self.outputs

        # Local derivatives of each hidden state with respect to its step's input and recurrent projections.
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        update, reset = gates[:, 0], gates[:, 1]
        candidate_deriv = (1 - update) * (1 - candidates**2)
        update_deriv = (prev_states - candidates) * 2 * update * (1 - update)
        reset_deriv = candidate_deriv * hidden_proj * 2 * reset * (1 - reset)
        d_hidden_proj = np.stack(
            [update_deriv, reset_deriv, candidate_deriv * reset], axis=1
        )
        recurrent_transposed = np.ascontiguousarray(self.recurrent.swapaxes(2, 3))
        for t in reversed(range(len(row_indices))):
            d_hidden_proj[t] *= d_states[t]
            if t:
                d_states[t - 1] += d_states[t] * update[t] + (
                    d_hidden_proj[t] @ recurrent_transposed
                ).sum(axis=0)

        hidden_size = states.shape[-1]
        flat_idx = (
            row_indices[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        d_gates = (
            deriv * d_states for deriv in (update_deriv, reset_deriv, candidate_deriv)
        )
        d_inputs = np.array(
            [np.bincount(flat_idx, d.ravel(), self.inputs[0].size) for d in d_gates],
            states.dtype,
        )
        d_inputs = d_inputs.reshape(self.inputs.shape)
        d_inputs[:, PAD::256] = 0
        return ByteGru(
            d_inputs,
            (prev_states[:, None].swapaxes(3, 4) @ d_hidden_proj).sum(axis=0),
            (d_per_direction @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _steps(self, row_indices: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(gates, candidate's recurrent projection, candidate state, hidden state)`` for each time step."""
        state = np.zeros(
            (*row_indices.shape[1:], self.inputs.shape[-1]), self.inputs.dtype
        )
        for step_indices in row_indices:
            input_proj = self.inputs.take(step_indices, axis=1)
            hidden_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            # Operate in place because this loop dominates the runtime. (1 + tanh(x)) / 2 equals sigmoid(2x).
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[0]
            state += candidate
            yield gates, hidden_proj[2], candidate, state

    def _softmax(self, states: Iterable[np.ndarray], windows: np.ndarray) -> np.ndarray:
        direction_logits = np.array(
            [self.outputs @ state.swapaxes(1, 2) for state in states]
        )
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((windows != PAD) / exp_logits.sum(axis=1))[:, None]


def fit(
    network: ByteGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> ByteGru:
    """Train a copy of the network with one Adam step per ``(windows, labels)`` batch, at the matching learning rate."""
    network = ByteGru(*(weights.copy() for weights in network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        for weights, grad, m, v in zip(
            network, network.gradient(*batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= (
                lr * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )
    return network


def _input_row_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row indices into ``inputs``, with shape ``[step, direction, window]``."""
    return np.stack([windows, windows[::-1]], axis=1) + DIRECTION_ROW_OFFSETS
