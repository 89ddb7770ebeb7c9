"""A small bidirectional GRU (Cho et al., 2014) that classifies every byte in a window.

Arrays use the axis order (step, gate, direction, window, unit), omitting axes that don't apply. The gates are the
update gate, the reset gate and the candidate state. Both directions are computed together, one over the reversed bytes.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

PADDING_ID = 256
_N_SYMBOLS = 257


class Network(NamedTuple):
    """The network weights. Inputs are one-hot, so `inputs` is an embedding table indexed by direction and byte."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def init_network(n_units: int, n_classes: int, rng: np.random.Generator) -> Network:
    inputs = rng.normal(0, 0.5, (3, 2 * _N_SYMBOLS, n_units))
    inputs[0] += 1
    # Saturate the update gate for padding: the state passes through unchanged, and no gradient reaches these weights.
    inputs[0, PADDING_ID::_N_SYMBOLS] = 100
    recurrent = rng.normal(0, n_units**-0.5, (3, 2, n_units, n_units))
    outputs = rng.normal(0, n_units**-0.5, (2, n_classes, n_units))
    return Network(
        *(
            param.astype(np.float32)
            for param in (inputs, recurrent, outputs, np.zeros((n_classes, 1)))
        )
    )


def predict_position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return class probabilities with shape (step, class, window) for token ids with shape (step, window)."""
    states = _allocate_states(network, windows)
    for step, token_ids in enumerate(_bidirectional_inputs(windows)):
        _gru_step(network, token_ids, states[step], states[step + 1])
    return _probabilities(network, states[1:])


def loss_and_gradient(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Compute the mean cross-entropy of all bytes against their window's label, and its gradient by backpropagation."""
    token_ids = _bidirectional_inputs(windows)
    states = _allocate_states(network, windows)
    activations = [
        _gru_step(network, token_ids[step], states[step], states[step + 1])
        for step in range(len(windows))
    ]
    errors = _probabilities(network, states[1:])
    window_indices = np.arange(len(labels))
    is_byte = windows != PADDING_ID
    loss = -np.log(errors[:, labels, window_indices][is_byte] + 1e-30).mean()
    errors[:, labels, window_indices] -= 1
    errors *= is_byte[:, None] / is_byte.sum()

    grad_logits = np.stack([errors, errors[::-1]], axis=1)
    grad_from_outputs = grad_logits.mT @ network.outputs
    grad_inputs = np.empty((len(windows), 3, *states.shape[1:]), states.dtype)
    grad_recurrent = np.zeros_like(network.recurrent)
    grad_state = np.zeros_like(states[0])
    for step in reversed(range(len(windows))):
        (update, reset, candidate), hidden_proj = activations[step]
        grad_state += grad_from_outputs[step]
        grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
        grad_update = grad_state * (states[step] - candidate) * update * (1 - update)
        grad_inputs[step] = grad_gates = np.stack(
            [
                grad_update,
                grad_candidate * hidden_proj * reset * (1 - reset),
                grad_candidate,
            ]
        )
        grad_gates[2] *= reset
        grad_recurrent += states[step].mT @ grad_gates
        grad_state = grad_state * update + (grad_gates @ network.recurrent.mT).sum(
            axis=0
        )

    _, n_rows, n_units = network.inputs.shape
    flat_indices = (token_ids[:, None] + n_rows * np.arange(3)[:, None, None])[
        ..., None
    ] * n_units + np.arange(n_units)
    grad_embeddings = np.bincount(
        flat_indices.ravel(), grad_inputs.ravel(), network.inputs.size
    ).reshape(network.inputs.shape)
    grad_outputs = (grad_logits @ states[1:]).sum(axis=0)
    return float(loss), Network(
        grad_embeddings, grad_recurrent, grad_outputs, errors.sum(axis=(0, 2))[:, None]
    )


def fit(
    network: Network,
    batches: Sequence[tuple[np.ndarray, np.ndarray]],
    learning_rate: float = 0.03,
) -> None:
    """Train in place on (windows, labels) batches, using Adam with gradient clipping and linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (windows, labels) in enumerate(batches):
        _, gradient = loss_and_gradient(network, windows, labels)
        step_size = (
            learning_rate
            * (1 - step / len(batches))
            * (1 - 0.99 ** (step + 1)) ** 0.5
            / (1 - 0.9 ** (step + 1))
        )
        for param, grad, first_moment, second_moment in zip(
            network, _clip_gradient(gradient), first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _clip_gradient(gradient: Network) -> Iterator[np.ndarray]:
    norm = sum(float((grad**2).sum()) for grad in gradient) ** 0.5
    return (grad / max(norm, 1) for grad in gradient)


def _bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + _N_SYMBOLS], axis=1).astype(
        np.intp, order="C"
    )


def _allocate_states(network: Network, windows: np.ndarray) -> np.ndarray:
    """Allocate a buffer for the initial hidden state, which is zero, and the state after each step."""
    states = np.empty(
        (len(windows) + 1, 2, windows.shape[1], network.inputs.shape[-1]),
        network.inputs.dtype,
    )
    states[0] = 0
    return states


def _gru_step(
    network: Network, token_ids: np.ndarray, state: np.ndarray, out: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Write the next hidden state to `out`. Return the gates and the candidate's recurrent term before the reset gate."""
    gates = network.inputs.take(token_ids, axis=1)
    hidden_proj = state @ network.recurrent
    sigmoids, (update, reset, candidate) = gates[:2], gates
    sigmoids += hidden_proj[:2]
    sigmoids *= 0.5
    np.tanh(sigmoids, out=sigmoids)
    sigmoids *= 0.5
    sigmoids += 0.5
    candidate += np.multiply(reset, hidden_proj[2], out=out)
    np.tanh(candidate, out=candidate)
    np.subtract(state, candidate, out=out)
    out *= update
    out += candidate
    return gates, hidden_proj[2]


def _probabilities(network: Network, states: np.ndarray) -> np.ndarray:
    direction_logits = network.outputs @ states.mT
    scores = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores
