"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (step, feature, window), so every operation is vectorised over long rows.
"""

from __future__ import annotations

import numpy as np

ModelWeights = dict[str, np.ndarray]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initialize_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> ModelWeights:
    """Return random weights. Layer rows are ordered: update gate, reset gate, candidate state."""
    shapes = {"attention": (2 * hidden_size,), "output": (2 * hidden_size,)}
    weights = {"output_bias": np.zeros(1)}
    for direction in _DIRECTIONS:
        shapes[f"{direction}_input"] = (3 * hidden_size, input_size)
        shapes[f"{direction}_state"] = (3 * hidden_size, hidden_size)
        weights[f"{direction}_bias"] = np.zeros((3 * hidden_size, 1))
    weights |= {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a batch of windows, producing one ``logits`` entry per window.

    ``word_mask`` has one row per time step and is false at padded positions.
    """

    def __init__(
        self, weights: ModelWeights, inputs: np.ndarray, word_mask: np.ndarray
    ):
        self._weights = weights
        self._inputs = inputs
        self._tapes = {}
        self._states = np.concatenate(
            [
                self._read(name, inputs[order])[order]
                for name, order in _DIRECTIONS.items()
            ],
            axis=1,
        )
        scores = np.where(word_mask, weights["attention"] @ self._states, -1e4)
        attention = np.exp(scores - scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[ModelWeights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the weight and input gradients."""
        grad_step_logits = self._attention * grad_logits
        grad_scores = grad_step_logits * (self._votes - self._pooled)
        grad_weights = {"output_bias": grad_logits.sum(keepdims=True)}
        grad_states = np.zeros_like(self._states)
        for name, grad_output in (
            ("output", grad_step_logits),
            ("attention", grad_scores),
        ):
            grad_weights[name] = np.einsum("sw,sfw->f", grad_output, self._states)
            grad_states += self._weights[name][:, None] * grad_output[:, None]
        grad_inputs = np.zeros_like(self._inputs)
        for (name, order), grad_hidden in zip(
            _DIRECTIONS.items(), np.split(grad_states, 2, axis=1)
        ):
            grad_input_proj, grad_weights[f"{name}_state"] = self._unread(
                name, grad_hidden[order]
            )
            grad_input_proj = grad_input_proj[order]
            grad_weights[f"{name}_input"] = np.tensordot(
                grad_input_proj, self._inputs, ([0, 2], [0, 2])
            )
            grad_weights[f"{name}_bias"] = grad_input_proj.sum(axis=(0, 2))[:, None]
            grad_inputs += self._weights[f"{name}_input"].T @ grad_input_proj
        return grad_weights, grad_inputs

    def _read(self, direction: str, inputs: np.ndarray) -> np.ndarray:
        recurrent_weights = self._weights[f"{direction}_state"]
        input_projs = self._weights[f"{direction}_input"] @ inputs
        input_projs += self._weights[f"{direction}_bias"]
        hidden_size = recurrent_weights.shape[1]
        states = np.zeros((len(inputs) + 1, hidden_size, inputs.shape[2]), inputs.dtype)
        tape = self._tapes[direction] = []
        for step, input_proj in enumerate(input_projs):
            state = states[step]
            hidden_proj = recurrent_weights @ state
            gates = sigmoid(input_proj[:-hidden_size] + hidden_proj[:-hidden_size])
            update = gates[:hidden_size]
            reset = gates[hidden_size:]
            hidden_proj = hidden_proj[-hidden_size:]
            candidate = np.tanh(input_proj[-hidden_size:] + reset * hidden_proj)
            np.add(state, update * (candidate - state), out=states[step + 1])
            tape.append((state, update, reset, hidden_proj, candidate))
        return states[1:]

    def _unread(
        self, direction: str, grad_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time, returning input projection and recurrent weight gradients."""
        recurrent_weights = self._weights[f"{direction}_state"]
        grad_input_projs = []
        grad_recurrent = np.zeros_like(recurrent_weights)
        grad_carry = 0
        for grad_state, activations in zip(
            grad_states[::-1], self._tapes[direction][::-1]
        ):
            state, update, reset, hidden_proj, candidate = activations
            grad_state = grad_state + grad_carry
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - state) * update * (1 - update)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input_projs.append(
                np.concatenate([grad_update, grad_reset, grad_candidate])
            )
            grad_hidden_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset]
            )
            grad_recurrent += grad_hidden_proj @ state.T
            grad_carry = (
                grad_state * (1 - update) + recurrent_weights.T @ grad_hidden_proj
            )
        return np.stack(grad_input_projs[::-1]), grad_recurrent


class Adam:
    """Adam optimiser (Kingma and Ba, 2014). Updates weights in place."""

    def __init__(self, weights: ModelWeights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, gradients: ModelWeights, learning_rate: float) -> None:
        """Apply one optimisation step."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
