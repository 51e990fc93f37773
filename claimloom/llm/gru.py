"""A bidirectional GRU (Cho et al., 2014) that labels every position in a sequence.

Input is a symbol array of shape (time, batch). Internal arrays have the axes gate (update, reset, candidate),
direction (forward, backward), batch and hidden unit, so each step computes both directions at once.
"""

from dataclasses import dataclass

import numpy as np

from claimloom.llm.training import sigmoid


@dataclass(frozen=True)
class Tagger:
    """GRU sequence tagger. ``inputs`` holds symbol embeddings per gate and direction, with gate biases folded in."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        vocab_size: int,
        hidden_size: int,
        num_classes: int,
        rng: np.random.Generator,
    ) -> "Tagger":
        shapes = [
            (3, 2 * vocab_size, hidden_size),
            (3, 2, hidden_size, hidden_size),
            (2, num_classes, hidden_size),
            (num_classes, 1),
        ]
        stddevs = [0.1, hidden_size**-0.5, hidden_size**-0.5, 0]
        return cls(
            *(
                rng.normal(0, stddev, shape).astype(np.float32)
                for stddev, shape in zip(stddevs, shapes)
            )
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def _both_ways(self, symbols: np.ndarray) -> np.ndarray:
        symbols = symbols.astype(np.intp)
        return np.stack([symbols, symbols[::-1] + self.inputs.shape[1] // 2], axis=1)

    def _run(self, steps: np.ndarray, activations: list | None = None) -> np.ndarray:
        """Run the forward pass and return the initial zero state followed by the hidden state after each step."""
        states = np.zeros(
            (len(steps) + 1, *steps.shape[1:], self.inputs.shape[2]), self.inputs.dtype
        )
        for symbols, state, next_state in zip(steps, states, states[1:]):
            input_proj = self.inputs.take(symbols, axis=1)
            hidden_proj = state @ self.recurrent
            update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            np.add(state, update * (candidate - state), out=next_state)
            if activations is not None:
                activations.append((update, reset, candidate, hidden_proj[2]))
        return states

    def _label(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.outputs @ states[1:].swapaxes(2, 3)
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (time, class, batch)."""
        return self._label(self._run(self._both_ways(symbols)))

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> list[np.ndarray]:
        """Compute cross-entropy gradients by backpropagation through time.

        ``labels`` has one label per sequence, and ``weights`` has one loss weight per position.
        """
        steps, activations = self._both_ways(symbols), []
        states = self._run(steps, activations)
        grad_logits = self._label(states)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= weights[:, None]
        grad_direction_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_outputs = grad_direction_logits.swapaxes(2, 3) @ self.outputs

        grad_input_proj = np.empty((3, *grad_from_outputs.shape), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(states[0])
        recurrent_transposed = self.recurrent.swapaxes(2, 3).copy()
        for t in reversed(range(len(steps))):
            update, reset, candidate, hidden_proj = activations[t]
            grad_state += grad_from_outputs[t]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - states[t]) * update * (1 - update)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input_proj[:, t] = grad_update, grad_reset, grad_candidate
            grad_hidden_proj = np.stack(
                [grad_update, grad_reset, grad_candidate * reset]
            )
            grad_recurrent += states[t].swapaxes(1, 2) @ grad_hidden_proj
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj @ recurrent_transposed
            ).sum(axis=0)

        _, num_embeddings, hidden_size = self.inputs.shape
        flat_indices = (steps[..., None] * hidden_size + np.arange(hidden_size)).ravel()
        grad_inputs = np.array(
            [
                np.bincount(
                    flat_indices, grad_gate.ravel(), num_embeddings * hidden_size
                )
                for grad_gate in grad_input_proj
            ]
        )
        grad_outputs = (grad_direction_logits @ states[1:]).sum(axis=0)
        return [
            grad_inputs.reshape(self.inputs.shape),
            grad_recurrent,
            grad_outputs,
            grad_logits.sum(axis=(0, 2))[:, None],
        ]
