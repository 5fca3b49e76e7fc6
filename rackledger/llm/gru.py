"""A numpy implementation of a bidirectional GRU (Cho et al., 2014) that labels each byte of a window.

Gates and candidate states use the softsign activation, x / (1 + |x|), which costs a third as much as tanh. Windows are
the columns of a byte matrix, so each time step is vectorized across all windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Pads the last window of a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_RESET, _UPDATE, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Weights(NamedTuple):
    """GRU parameters, indexed by direction first. A byte's row in ``inputs`` is its projected embedding plus a bias."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, label, unit

    @classmethod
    def random(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> Weights:
        shapes = (
            (2, 3, 256, hidden_size),
            (2, 3, hidden_size, hidden_size),
            (2, num_labels, hidden_size),
        )
        return cls(
            *(
                rng.normal(0, hidden_size**-0.5, shape).astype(np.float32)
                for shape in shapes
            )
        )


class _StepState(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def split_into_windows(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one padded window per column, and the index of each column's source text."""
    padded = [text + bytes([PADDING]) * (-len(text) % width) for text in texts]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(text) // width for text in padded]
    )
    return np.frombuffer(b"".join(padded), np.uint8).reshape(-1, width).T, text_indices


def predict_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return label probabilities indexed by (position, label, window). Padding positions are all zeros."""
    logits = np.zeros(
        (len(windows), weights.outputs.shape[1], windows.shape[1]),
        weights.outputs.dtype,
    )
    for direction, order in enumerate(_DIRECTIONS):
        for step_logits, step in zip(
            logits[order], _run(weights, direction, windows[order])
        ):
            step_logits += weights.outputs[direction] @ step.after.T
    return _softmax(logits, windows)


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean per-position cross-entropy loss by backpropagation through time."""
    forward_passes = [
        list(_run(weights, direction, windows[order]))
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = [
        np.stack([step.after for step in steps])[order]
        for steps, order in zip(forward_passes, _DIRECTIONS)
    ]
    logits = sum(
        outputs @ state.swapaxes(1, 2)
        for outputs, state in zip(weights.outputs, states)
    )
    is_text = windows != PADDING
    logit_grads = _softmax(logits, windows)
    logit_grads -= (
        labels[:, None] == np.arange(logit_grads.shape[1])[:, None]
    ) & is_text[:, None]
    logit_grads /= is_text.sum()

    grads = Weights(*map(np.zeros_like, weights))
    for direction, order in enumerate(_DIRECTIONS):
        grads.outputs[direction] = (logit_grads @ states[direction]).sum(axis=0)
        output_grads = (logit_grads.swapaxes(1, 2) @ weights.outputs[direction])[order]
        input_grads, grads.recurrent[direction] = _backpropagate_through_time(
            forward_passes[direction], output_grads, weights.recurrent[direction]
        )
        for gate, unit in np.ndindex(3, input_grads.shape[-1]):
            byte_grads = np.bincount(
                windows[order].ravel(), input_grads[:, gate, :, unit].ravel(), 256
            )
            grads.inputs[direction, gate, :, unit] = byte_grads
    return grads


def train(
    weights: Weights,
    batches: Sequence[tuple[np.ndarray, np.ndarray]],
    learning_rate: float = 0.06,
) -> Weights:
    """Take one Adam step per batch of windows and labels, decaying the learning rate linearly to zero."""
    weights = Weights(*map(np.copy, weights))
    first_moments, second_moments = [
        list(map(np.zeros_like, weights)) for _ in range(2)
    ]
    for step, batch in enumerate(batches, 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, compute_gradients(weights, *batch), first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _run(weights: Weights, direction: int, windows: np.ndarray) -> Iterator[_StepState]:
    input_weights = weights.inputs[direction]
    recurrent_weights = weights.recurrent[direction]
    state = np.zeros(
        (windows.shape[1], recurrent_weights.shape[-1]), recurrent_weights.dtype
    )
    for step_bytes in windows:
        preactivations = input_weights.take(step_bytes, axis=1)
        hidden_proj = state @ recurrent_weights
        preactivations[:_CANDIDATE] += hidden_proj[:_CANDIDATE]
        gates = _softsign(preactivations[:_CANDIDATE])
        gates += 1
        gates *= 0.5
        preactivations[_CANDIDATE] += gates[_RESET] * hidden_proj[_CANDIDATE]
        candidate = _softsign(preactivations[_CANDIDATE])
        prev_state = state
        state = state + gates[_UPDATE] * (candidate - state)
        yield _StepState(prev_state, gates, hidden_proj[_CANDIDATE], candidate, state)


def _backpropagate_through_time(
    steps: list[_StepState], output_grads: np.ndarray, recurrent_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through one direction, returning gradients for each step's input rows and the recurrent weights."""
    input_grads = np.empty(
        (len(steps), 3, *output_grads.shape[1:]), recurrent_weights.dtype
    )
    recurrent_grad = np.zeros_like(recurrent_weights)
    next_step_grad = 0
    for step, output_grad, input_grad in zip(
        steps[::-1], output_grads[::-1], input_grads[::-1]
    ):
        state_grad, (reset, update) = next_step_grad + output_grad, step.gates
        input_grad[_CANDIDATE] = state_grad * update * (1 - np.abs(step.candidate)) ** 2
        input_grad[_RESET] = input_grad[_CANDIDATE] * step.recalled
        input_grad[_UPDATE] = state_grad * (step.candidate - step.before)
        input_grad[:_CANDIDATE] *= 0.5 * (1 - np.abs(2 * step.gates - 1)) ** 2
        hidden_proj_grad = input_grad.copy()
        hidden_proj_grad[_CANDIDATE] *= reset
        recurrent_grad += step.before.T @ hidden_proj_grad
        next_step_grad = state_grad * (1 - update) + (
            hidden_proj_grad @ recurrent_weights.swapaxes(1, 2)
        ).sum(axis=0)
    return input_grads, recurrent_grad


def _softsign(values: np.ndarray) -> np.ndarray:
    """Apply softsign in place."""
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _softmax(logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Apply softmax over the labels in place, zeroing padding positions."""
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= (windows != PADDING)[:, None] / logits.sum(axis=1, keepdims=True)
    return logits
