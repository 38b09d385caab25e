"""A bidirectional gated recurrent unit (GRU) network that classifies every byte in a window.

Windows are arrays of shape (steps, windows). Both directions are computed together, with the second
reading the steps in reverse. Gate arrays have the axes (gate, direction, window, unit), and the
gates are ordered update, reset, candidate.
"""

import numpy as np

from wicketlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

PADDING = 256
_VOCAB_SIZE = 257


class ByteGru:
    def __init__(self, units: int, classes: int, random: np.random.Generator):
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return (scale * random.standard_normal(shape)).astype(np.float32)

        self.inputs = init_weights(0.1, 3, 2 * _VOCAB_SIZE, units)
        # Bias the update gates towards zero so that the hidden state retains early bytes.
        self.inputs[0] -= 1.5
        self.recurrent = init_weights(0.5 / units**0.5, 3, 2, units, units)
        self.outputs = init_weights(0.1, 2, classes, units)
        self.bias = np.zeros((classes, 1), np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (steps, classes, windows), with zeros for padding."""
        return self._classify(self._states(_embedding_indices(windows)), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the mean cross-entropy per byte through time. Each window has one label."""
        input_ids, tape = _embedding_indices(windows), []
        states = self._states(input_ids, tape)
        is_byte = windows != PADDING
        d_scores = self._classify(states, windows)
        d_scores[:, labels, np.arange(len(labels))] -= is_byte
        d_scores /= int(is_byte.sum())
        d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_states = d_direction_scores.swapaxes(2, 3) @ self.outputs

        d_gates = np.empty((len(tape), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for step in reversed(range(len(tape))):
            prev_state, update, reset, state_proj, candidate = tape[step]
            d_state = d_state + d_states[step]
            d_gate = d_gates[step]
            d_gate[2] = d_state * update * (1 - candidate**2)
            d_gate[1] = d_gate[2] * state_proj * reset * (1 - reset)
            d_gate[0] = d_state * (candidate - prev_state) * update * (1 - update)
            d_state_proj = d_gate.copy()
            d_state_proj[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_state_proj
            d_state = d_state * (1 - update) + (
                d_state_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(0)

        d_inputs = np.zeros_like(self.inputs)
        for gate, unit in np.ndindex(3, states.shape[-1]):
            unit_grads = d_gates[:, gate, ..., unit].ravel()
            d_inputs[gate, :, unit] = np.bincount(
                input_ids.ravel(), unit_grads, 2 * _VOCAB_SIZE
            )
        d_bias = d_scores.sum(axis=(0, 2))[:, None]
        return [
            d_inputs,
            d_recurrent,
            (d_direction_scores @ states).sum(axis=0),
            d_bias,
        ]

    def _states(self, input_ids: np.ndarray, tape: list | None = None) -> np.ndarray:
        states = np.empty((*input_ids.shape, self.inputs.shape[-1]), self.inputs.dtype)
        prev_state = np.zeros_like(states[0])
        for step_ids, state in zip(input_ids, states):
            gates = self.inputs.take(step_ids, axis=1)
            state_proj = prev_state @ self.recurrent
            update, reset, candidate = gates
            _add_sigmoid_inplace(gates[:2], state_proj[:2])
            candidate += reset * state_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, prev_state, out=state)
            state *= update
            state += prev_state
            if tape is not None:
                tape.append((prev_state, update, reset, state_proj[2], candidate))
            prev_state = state
        return states

    def _classify(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        direction_scores = self.outputs @ states.swapaxes(2, 3)
        scores = direction_scores[:, 0] + direction_scores[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores


def _embedding_indices(windows: np.ndarray) -> np.ndarray:
    """Return indices into the input embedding table, of shape (steps, direction, windows)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


def _add_sigmoid_inplace(target: np.ndarray, addend: np.ndarray) -> None:
    target += addend
    target *= 0.5
    np.tanh(target, out=target)
    target += 1
    target *= 0.5
