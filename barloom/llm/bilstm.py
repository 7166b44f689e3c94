"""NumPy training and inference for a small character-level BiLSTM-CRF.

The model must process every character of a corpus on CPUs. For speed, gates and cells use clipped
activations, which cost a tenth of ``tanh``, and arrays put the batch dimension last, so each time
step is one matrix multiplication and a few long vector operations. Axis 0 of the recurrent weights
and states is the direction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from barloom.llm import crf

# Bounded transition scores and a small margin loss on the outside tag let the decoder
# prove that nearly all plain text is outside any span.
MAX_TRANSITION = 1.5
MARGIN_LOSS_WEIGHT = 0.02
_MAX_GRADIENT_NORM = 5.0


class BiLstmWeights(NamedTuple):
    """Model weights. ``gates`` maps (hidden, embedding, 1) to the input, forget and output gates
    and the candidate cell state; ``output`` maps each direction's hidden state to tag scores.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


class _LstmStep(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    old_cell: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


def init_network(
    vocab_size: int,
    n_tags: int,
    embedding_dim: int,
    hidden_size: int,
    rng: np.random.Generator,
) -> BiLstmWeights:
    """Initialize small random weights, with gate biases of 0.5 (0.7 for the forget gate)."""
    gates = rng.normal(0, 0.08, (2, 4 * hidden_size, hidden_size + embedding_dim + 1))
    gates[:, :, -1] = np.repeat([0.5, 0.7, 0.5, 0.0], hidden_size)
    weights = (
        rng.normal(0, 0.5, (vocab_size, embedding_dim)),
        gates,
        rng.normal(0, 0.5, (2, n_tags, hidden_size)),
        4.0 * (np.arange(n_tags) == crf.OUTSIDE_TAG)[:, None],
        np.zeros((n_tags, n_tags)),
    )
    return BiLstmWeights(*(array.astype(np.float32) for array in weights))


def compute_emissions(
    network: BiLstmWeights, symbols: np.ndarray, context_len: int = 0
) -> np.ndarray:
    """Return scores (step, tag, batch) for ``symbols`` (step, batch), trimming context at both ends."""
    output_len = len(symbols) - 2 * context_len
    batch_size = symbols.shape[1]
    hidden = np.empty(
        (output_len, 2, network.output.shape[2], batch_size), network.gates.dtype
    )
    steps = _forward_pass(network, symbols, _zero_state(network, batch_size))
    for t, step in zip(range(-context_len, output_len), steps):
        if t >= 0:
            hidden[t, 0], hidden[-1 - t, 1] = step.hidden
    scores = np.hstack(network.output) @ hidden.reshape(output_len, -1, batch_size)
    scores += network.bias
    return scores


def compute_gradients(
    network: BiLstmWeights,
    symbols: np.ndarray,
    tags: np.ndarray,
    state: np.ndarray | None = None,
    margin_loss_weight: float = 0.0,
) -> tuple[float, BiLstmWeights, np.ndarray]:
    """Return the batch loss, its gradients by backpropagation through time, and the final state."""
    state = _zero_state(network, symbols.shape[1]) if state is None else state
    activations = _LstmStep(
        *map(np.stack, zip(*_forward_pass(network, symbols, state)))
    )
    scores = network.output @ activations.hidden
    scores = scores[:, 0] + scores[::-1, 1] + network.bias
    loss, d_scores, d_transitions = crf.compute_nll_gradients(
        scores, network.transitions, tags
    )
    hinge_loss, d_hinge = crf.compute_hinge_gradients(
        scores, tags, crf.max_transition_gains(network.transitions) + 1
    )
    loss = loss + margin_loss_weight * hinge_loss
    d_stacked_scores = _stack_bidirectional(d_scores + margin_loss_weight * d_hinge)
    d_gates = _backprop_through_time(
        network, activations, network.output.swapaxes(1, 2) @ d_stacked_scores
    )
    hidden_size = network.output.shape[2]
    d_embedded = network.gates[:, :, hidden_size:-1].swapaxes(1, 2) @ d_gates
    flat_symbols = _stack_bidirectional(symbols).ravel()
    d_embedding = [
        np.bincount(flat_symbols, d_feature.ravel(), len(network.embedding))
        for d_feature in np.moveaxis(d_embedded, 2, 0)
    ]
    grads = BiLstmWeights(
        embedding=np.stack(d_embedding, axis=1),
        gates=(d_gates @ activations.inputs.swapaxes(2, 3)).sum(axis=0),
        output=(d_stacked_scores @ activations.hidden.swapaxes(2, 3)).sum(axis=0),
        bias=d_scores.sum(axis=(0, 2))[:, None],
        transitions=d_transitions,
    )
    return loss, grads, np.stack([activations.hidden[-1], activations.cell[-1]])


def fit(
    network: BiLstmWeights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train in place with Adam, one step for each batch of (symbols, tags) and learning rate.

    Half of each batch starts from the previous batch's final state. This exposes the network to
    the states it reaches late in a long window, even though it is trained on short ones.
    """
    first_moments, second_moments = (
        [np.zeros_like(array) for array in network] for _ in range(2)
    )
    state = None
    for step, (learning_rate, (symbols, tags)) in enumerate(
        zip(learning_rates, batches), 1
    ):
        _, grads, state = compute_gradients(
            network, symbols, tags, state, MARGIN_LOSS_WEIGHT
        )
        state[..., ::2] = 0
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        scale = 1 / max(symbols.shape[1], grad_norm / _MAX_GRADIENT_NORM)
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad * scale - first_moment)
            second_moment += 0.01 * (np.square(grad * scale) - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6
            weights -= learning_rate * first_moment / (1 - 0.9**step) / denom
        network.transitions.clip(
            -MAX_TRANSITION, MAX_TRANSITION, out=network.transitions
        )


def _zero_state(network: BiLstmWeights, batch_size: int) -> np.ndarray:
    return np.zeros((2, 2, network.output.shape[2], batch_size), network.gates.dtype)


def _stack_bidirectional(steps: np.ndarray) -> np.ndarray:
    return np.stack([steps, steps[::-1]], axis=1)


def _forward_pass(
    network: BiLstmWeights, symbols: np.ndarray, state: np.ndarray
) -> Iterator[_LstmStep]:
    hidden, cell = state
    _, hidden_size, batch_size = hidden.shape
    embedding_with_bias = np.pad(network.embedding, ((0, 0), (0, 1)), constant_values=1)
    for step_symbols in _stack_bidirectional(symbols):
        inputs = np.empty((2, network.gates.shape[2], batch_size), hidden.dtype)
        inputs[:, :hidden_size] = hidden
        inputs[:, hidden_size:] = embedding_with_bias.take(
            step_symbols, axis=0
        ).swapaxes(1, 2)
        gates = (network.gates @ inputs).reshape(2, 4, hidden_size, batch_size)
        gates[:, :3].clip(0, 1, out=gates[:, :3])
        gates[:, 3].clip(-1, 1, out=gates[:, 3])
        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
        prev_cell = cell
        cell = (forget_gate * cell + input_gate * candidate).clip(-1, 1)
        hidden = output_gate * cell
        yield _LstmStep(inputs, gates, prev_cell, cell, hidden)


def _backprop_through_time(
    network: BiLstmWeights, activations: _LstmStep, d_outputs: np.ndarray
) -> np.ndarray:
    """Compute gate pre-activation gradients from each time step's hidden state gradient."""
    seq_len, _, hidden_size, batch_size = activations.hidden.shape
    input_gate, forget_gate, output_gate, candidate = np.moveaxis(
        activations.gates, 2, 0
    )
    lower_bounds = np.array([0, 0, 0, -1], activations.gates.dtype)[:, None, None]
    d_gates = np.stack(
        [candidate, activations.old_cell, activations.cell, input_gate], axis=2
    )
    d_gates *= (activations.gates > lower_bounds) & (activations.gates < 1)
    is_unclipped = np.abs(activations.cell) < 1
    recurrent_weights = network.gates[:, :, :hidden_size].swapaxes(1, 2).copy()
    d_hidden = d_cell = 0
    for t in reversed(range(seq_len)):
        d_hidden = d_hidden + d_outputs[t]
        d_cell = (d_cell + d_hidden * output_gate[t]) * is_unclipped[t]
        d_gates[t, :, :2] *= d_cell[:, None]
        d_gates[t, :, 2] *= d_hidden
        d_gates[t, :, 3] *= d_cell
        d_hidden = recurrent_weights @ d_gates[t].reshape(2, -1, batch_size)
        d_cell = d_cell * forget_gate[t]
    return d_gates.reshape(seq_len, 2, -1, batch_size)
