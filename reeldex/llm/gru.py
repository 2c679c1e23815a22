"""Byte-level bidirectional GRU (Cho et al., 2014) that predicts a label at every position.

Batches are time-major: each sequence is a column of the symbol matrix, so one step advances them all.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))
# Saturates the update gate at exactly 1, so padding leaves the state unchanged and gets no gradient.
_GATE_SATURATION = 1e4


class Network(NamedTuple):
    """GRU weights. Every field except ``bias`` stacks the forward direction, then the backward one."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, hidden_size: int, n_labels: int, rng: np.random.Generator
    ) -> "Network":
        """Initialise a network with small random weights."""
        input_weights = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
        # Vary the update gate bias so that hidden units start with different memory timescales.
        input_weights[:, _UPDATE] += np.linspace(0, 2, hidden_size)
        input_weights[:, _UPDATE, PADDING] = _GATE_SATURATION
        recurrent_weights = rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
        )
        output_weights = rng.normal(
            0, 1 / np.sqrt(hidden_size), (2, n_labels, hidden_size)
        )
        return cls(
            *(
                param.astype(np.float32)
                for param in (
                    input_weights,
                    recurrent_weights,
                    output_weights,
                    np.zeros((n_labels, 1)),
                )
            )
        )

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (position, label, sequence), set to 0 at padding."""
        logits = np.tile(self.bias, (len(symbols), 1, symbols.shape[1]))
        for direction, order in enumerate(_DIRECTIONS):
            for step_logits, (state, _, _) in zip(
                logits[order], self._steps(direction, symbols[order])
            ):
                step_logits += self.outputs[direction] @ state.T
        return _softmax(logits, symbols)

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean cross-entropy, using each sequence's label at all its positions."""
        activations = [
            [
                np.stack(values)
                for values in zip(*self._steps(direction, symbols[order]))
            ]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        states = [cache[0][order] for cache, order in zip(activations, _DIRECTIONS)]
        logits = self.bias + sum(
            weights @ state.swapaxes(1, 2)
            for weights, state in zip(self.outputs, states)
        )
        grad_logits = _softmax(logits, symbols)
        grad_logits[:, labels, np.arange(len(labels))] -= symbols != PADDING
        grad_logits /= np.count_nonzero(symbols != PADDING)

        direction_grads = []
        for direction, order in enumerate(_DIRECTIONS):
            upstream_grads = grad_logits[order].swapaxes(1, 2) @ self.outputs[direction]
            grad_input_weights, grad_recurrent_weights = self._back_through_time(
                direction, symbols[order], upstream_grads, *activations[direction]
            )
            direction_grads.append(
                (
                    grad_input_weights,
                    grad_recurrent_weights,
                    (grad_logits @ states[direction]).sum(axis=0),
                )
            )
        return Network(
            *map(np.stack, zip(*direction_grads)), grad_logits.sum(axis=(0, 2))[:, None]
        )

    def _steps(
        self, direction: int, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's hidden state, three gate activations and recurrent term of the candidate."""
        input_weights = self.inputs[direction]
        recurrent_weights = self.recurrent[direction]
        state = np.zeros(
            (symbols.shape[1], input_weights.shape[2]), input_weights.dtype
        )
        for step_symbols in symbols:
            gates = input_weights.take(step_symbols, axis=1)
            hidden_proj = state @ recurrent_weights
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is much faster to compute.
            sigmoids = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoids += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoids, out=sigmoids)
            sigmoids += 1
            sigmoids *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[_UPDATE]
            state += candidate
            yield state, gates, hidden_proj[_CANDIDATE]

    def _back_through_time(
        self,
        direction: int,
        symbols: np.ndarray,
        upstream_grads: np.ndarray,
        states: np.ndarray,
        gates: np.ndarray,
        candidate_hidden_proj: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return one direction's input and recurrent weight gradients."""
        prev_states = np.concatenate((np.zeros_like(states[:1]), states[:-1]))
        update, reset, candidate = gates.swapaxes(0, 1)
        d_update = (prev_states - candidate) * 2 * update * (1 - update)
        d_candidate = (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * candidate_hidden_proj * 2 * reset * (1 - reset)
        d_hidden_proj = np.stack((d_update, d_reset, d_candidate * reset))

        recurrent_weights_t = self.recurrent[direction].swapaxes(1, 2)
        grad_states, grad_next = np.empty_like(states), 0
        for step in reversed(range(len(states))):
            grad_states[step] = grad_state = upstream_grads[step] + grad_next
            grad_next = grad_state * update[step] + (
                d_hidden_proj[:, step] * grad_state @ recurrent_weights_t
            ).sum(axis=0)

        hidden_size = states.shape[2]
        grad_input_proj = (
            np.stack((d_update, d_reset, d_candidate)) * grad_states
        ).reshape(3, -1, hidden_size)
        grad_hidden_proj = (d_hidden_proj * grad_states).reshape(3, -1, hidden_size)
        unique_symbols = np.unique(symbols)
        grad_input_weights = np.zeros_like(self.inputs[direction])
        grad_input_weights[:, unique_symbols] = (
            unique_symbols[:, None] == symbols.ravel()
        ).astype(states.dtype) @ grad_input_proj
        return (
            grad_input_weights,
            prev_states.reshape(-1, hidden_size).T @ grad_hidden_proj,
        )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with the global gradient norm clipped to 1."""

    def __init__(self, network: Network):
        self._network, self._steps = network, 0
        self._moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in network
        ]

    def step(self, gradients: Network, learning_rate: float) -> None:
        """Update the network's weights in place."""
        self._steps += 1
        clip_divisor = max(
            1.0, float(np.sqrt(sum((grad**2).sum() for grad in gradients)))
        )
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for weights, gradient, (first_moment, second_moment) in zip(
            self._network, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient / clip_divisor - first_moment)
            second_moment += 0.01 * ((gradient / clip_divisor) ** 2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _softmax(logits: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= (symbols != PADDING)[:, None] / logits.sum(axis=1, keepdims=True)
    return logits
