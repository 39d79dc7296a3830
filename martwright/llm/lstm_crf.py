"""A NumPy implementation of a bidirectional LSTM with a linear-chain CRF layer (Huang, Xu and Yu, 2015).

Arrays are time-major with the batch axis last, so each step operates on long contiguous rows. Both directions are
computed together along an axis of length two. Tag 0 means "outside any span".

The activation is softsign, ``x / (1 + |x|)``, which NumPy computes nine times as fast as tanh.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Network(NamedTuple):
    """Model parameters, or their gradients.

    ``gates`` maps each direction's hidden state, input and a constant 1 (for the bias) to its input, forget and output
    gates and its candidate cell state. ``transitions[a, b]`` is the transition score from tag ``a`` to tag ``b``.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


def initial_network(
    families: np.ndarray,
    n_tags: int,
    embedding: int,
    hidden: int,
    random: np.random.Generator,
) -> Network:
    """Initialize parameters randomly. Input codes in a family share an initial embedding so rare codes generalize."""
    gates = random.normal(
        0, (hidden + embedding) ** -0.5, (2, 4 * hidden, hidden + embedding + 1)
    )
    gates[:, hidden : 2 * hidden, -1] = 1
    parameters = (
        random.normal(0, 0.7, (embedding, families.max() + 1))[:, families],
        gates,
        random.normal(0, hidden**-0.5, (2, n_tags, hidden)),
        np.zeros((n_tags, 1)),
        3 * (np.eye(n_tags) - 1),
    )
    return Network(*(parameter.astype(np.float32) for parameter in parameters))


def compute_emissions(
    network: Network, codes: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Score each tag at each position of ``codes``, saving activations for backpropagation in ``cache`` if given."""
    (seq_len, batch_size), (_, n_tags, hidden), dtype = (
        codes.shape,
        network.output.shape,
        network.gates.dtype,
    )
    embedded = network.embedding.take(codes, axis=1)
    inputs = np.zeros((2, network.gates.shape[2], batch_size), dtype)
    cell = np.zeros((2, hidden, batch_size), dtype)
    inputs[:, -1] = 1
    emissions = np.zeros((seq_len, n_tags, batch_size), dtype) + network.bias
    for step in range(seq_len):
        inputs[0, hidden:-1], inputs[1, hidden:-1] = (
            embedded[:, step],
            embedded[:, ~step],
        )
        gates = _softsign(network.gates @ inputs)
        sigmoids = gates[:, : 3 * hidden]
        sigmoids *= 0.5
        sigmoids += 0.5
        input_gate, forget_gate, output_gate, candidate = gates.reshape(
            2, 4, hidden, batch_size
        ).swapaxes(0, 1)
        prev_cell = cell
        cell = forget_gate * cell + input_gate * candidate
        cell_activation = _softsign(cell)
        if cache is not None:
            cache.append((inputs.copy(), gates, prev_cell, cell_activation))
        forward, backward = network.output @ np.multiply(
            output_gate, cell_activation, out=inputs[:, :hidden]
        )
        emissions[step] += forward
        emissions[~step] += backward
    return emissions


def has_span(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return whether each sequence's best path has a nonzero tag, using Viterbi's forward pass without backtracking."""
    best_scores = emissions[0]
    outside_score = emissions[0, 0]
    for scores in emissions[1:]:
        best_scores = (best_scores[:, None] + transitions[:, :, None]).max(
            axis=0
        ) + scores
        outside_score = outside_score + transitions[0, 0] + scores[0]
    return best_scores.max(axis=0) > outside_score


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag path for each sequence using the Viterbi algorithm."""
    best_scores = emissions.copy()
    for step in range(1, len(best_scores)):
        best_scores[step] += (
            best_scores[step - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)
        best_scores[step] -= best_scores[step, 0].copy()
    tags = np.empty((len(best_scores), best_scores.shape[2]), np.int64)
    tags[-1] = best_scores[-1].argmax(axis=0)
    for step in reversed(range(len(best_scores) - 1)):
        tags[step] = (best_scores[step] + transitions[:, tags[step + 1]]).argmax(axis=0)
    return tags


def loss_and_gradients(
    network: Network, codes: np.ndarray, tags: np.ndarray
) -> tuple[float, Network]:
    """Compute the negative log-likelihood of ``tags`` and its gradients using backpropagation through time."""
    cache: list = []
    loss, d_emissions, d_transitions = _crf_gradients(
        compute_emissions(network, codes, cache), network.transitions, tags
    )
    hidden = network.output.shape[2]
    batch_size = codes.shape[1]
    d_gate_weights = np.zeros_like(network.gates)
    d_output_weights = np.zeros_like(network.output)
    d_embedded = np.zeros((len(network.embedding), *codes.shape), d_gate_weights.dtype)
    d_hidden = d_cell = 0
    for step, (inputs, gates, prev_cell, cell_activation) in reversed(
        list(enumerate(cache))
    ):
        input_gate, forget_gate, output_gate, candidate = gates.reshape(
            2, 4, hidden, batch_size
        ).swapaxes(0, 1)
        d_scores = d_emissions[[step, ~step]]
        d_output_weights += d_scores @ (output_gate * cell_activation).mT
        d_hidden = d_hidden + network.output.mT @ d_scores
        d_cell = d_cell + d_hidden * output_gate * (1 - abs(cell_activation)) ** 2
        d_gates = np.hstack(
            [
                d_cell * candidate,
                d_cell * prev_cell,
                d_hidden * cell_activation,
                d_cell * input_gate,
            ]
        )
        d_gates[:, : 3 * hidden] *= (1 - abs(2 * gates[:, : 3 * hidden] - 1)) ** 2 / 2
        d_gates[:, 3 * hidden :] *= (1 - abs(candidate)) ** 2
        d_gate_weights += d_gates @ inputs.mT
        d_inputs = network.gates.mT @ d_gates
        d_embedded[:, step] += d_inputs[0, hidden:-1]
        d_embedded[:, ~step] += d_inputs[1, hidden:-1]
        d_hidden = d_inputs[:, :hidden]
        d_cell = d_cell * forget_gate
    n_codes = network.embedding.shape[1]
    d_embedding = np.array(
        [np.bincount(codes.ravel(), row.ravel(), n_codes) for row in d_embedded]
    )
    return loss, Network(
        d_embedding,
        d_gate_weights,
        d_output_weights,
        d_emissions.sum(axis=(0, 2))[:, None],
        d_transitions,
    )


def fit(
    network: Network,
    codes: np.ndarray,
    tags: np.ndarray,
    steps: int,
    random: np.random.Generator,
    batch_size: int = 48,
) -> None:
    """Train the network in place with Adam, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = random.integers(codes.shape[1], size=batch_size)
        _, gradients = loss_and_gradients(
            network, codes[:, batch_indices], tags[:, batch_indices]
        )
        # Clip the gradient norm so that an outlier batch cannot destabilize training.
        norm = max(
            np.sqrt(sum((gradient**2).sum() for gradient in gradients)), batch_size
        )
        learning_rate = (
            0.04 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient / norm - first_moment)
            second_moment += 0.01 * ((gradient / norm) ** 2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)


def _softsign(values: np.ndarray) -> np.ndarray:
    divisor = np.abs(values)
    divisor += 1
    return np.divide(values, divisor, out=divisor)


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its gradients using the scaled forward-backward algorithm.

    The gradients are the expected minus the observed counts of tags and transitions.
    """
    exp_emissions = np.exp(emissions, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.empty(tags.shape)
    for step in range(len(tags)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    exp_emissions /= scales[:, None]
    for step in reversed(range(1, len(tags))):
        backward[step - 1] = exp_transitions @ (exp_emissions[step] * backward[step])

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    time_and_batch_axes = ([0, 2], [0, 2])
    observed_transitions = np.tensordot(
        one_hot_tags[:-1], one_hot_tags[1:], time_and_batch_axes
    )
    expected_transitions = exp_transitions * np.tensordot(
        forward[:-1], (exp_emissions * backward)[1:], time_and_batch_axes
    )
    loss = (
        np.log(scales).sum()
        - (one_hot_tags * emissions).sum()
        - (observed_transitions * transitions).sum()
    )
    return (
        loss,
        (forward * backward - one_hot_tags).astype(emissions.dtype),
        expected_transitions - observed_transitions,
    )
