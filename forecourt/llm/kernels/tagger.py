"""Character-level BiLSTM-CRF tagger (Huang, Xu and Yu 2015) and its training loop.

Arrays are time-major with shape (position, ..., window), so each step is vectorized across windows. Both
directions are computed in the same step, stacked on an axis of length two.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

N_SYMBOLS = 128


class _LstmStep(NamedTuple):
    """The new hidden ``state`` of one LSTM step and the activations cached for backpropagation."""

    inputs: np.ndarray
    gates: np.ndarray
    last_cell: np.ndarray
    squashed_cell: np.ndarray
    state: np.ndarray


class Network(NamedTuple):
    """Model weights. ``gates`` maps [embedding, previous hidden state, 1] to input, forget, output and cell gates."""

    embedding: np.ndarray
    gates: np.ndarray
    emission: np.ndarray
    emission_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls, n_tags: int, embed_dim: int, n_hidden: int, rng: np.random.Generator
    ) -> "Network":
        """Initialize random weights. The forget gate bias is 1 so that long-range gradients flow from the start."""
        gates = rng.normal(0, 0.25, (2, 4 * n_hidden, embed_dim + n_hidden + 1))
        gates[:, n_hidden : 2 * n_hidden, -1] = 1
        embedding = rng.normal(0, 0.5, (N_SYMBOLS, embed_dim))
        emission = rng.normal(0, 0.2, (2, n_tags, n_hidden))
        weights = (
            embedding,
            gates,
            emission,
            np.zeros((n_tags, 1)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def decode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run Viterbi decoding and return the indices, tags and margins of the windows with any nonzero tag.

        Scores are relative to tag 0, so the margins of a span sum to its log-odds against no span.
        """
        emission = self.emission - self.emission[:, :1]
        transitions = self.transitions - self.transitions[0, 0]
        emissions = np.empty(
            (len(symbols), len(transitions), symbols.shape[1]), transitions.dtype
        )
        emissions[:] = self.emission_bias - self.emission_bias[0]
        for t, step in enumerate(self._steps(symbols)):
            forward, backward = emission @ step.state
            emissions[t] += forward
            emissions[-1 - t] += backward

        scores = emissions
        batch_transitions = np.repeat(transitions[:, :, None], symbols.shape[1], axis=2)
        for t in range(1, len(scores)):
            scores[t] += (scores[t - 1][:, None] + batch_transitions).max(axis=0)
        windows = np.flatnonzero(scores[-1].max(axis=0) > 0)
        scores, tags = scores[:, :, windows], np.empty(
            (len(scores), len(windows)), np.intp
        )
        tags[-1] = scores[-1].argmax(axis=0)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = (scores[t - 1] + transitions[:, tags[t]]).argmax(axis=0)

        margins = np.diff(
            np.take_along_axis(scores, tags[:, None], axis=1)[:, 0], axis=0, prepend=0
        )
        margins[:-1] += margins[1:] * (tags[1:] == 0)
        return windows, tags, margins

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the negative log-likelihood of the tags, summed over windows, and the gradients of all weights."""
        steps = _LstmStep(*map(np.stack, zip(*self._steps(symbols), strict=True)))
        emissions = (self.emission @ steps.state).sum(axis=1) + self.emission_bias
        loss, d_emissions, d_transitions = self._crf_loss(emissions, tags)
        d_embedding, d_gates = self._back_propagate(
            symbols, steps, self.emission.mT @ d_emissions[:, None]
        )
        d_emission = (d_emissions[:, None] @ steps.state.mT).sum(axis=0)
        return loss, Network(
            d_embedding,
            d_gates,
            d_emission,
            d_emissions.sum(axis=(0, 2))[:, None],
            d_transitions,
        )

    def _steps(self, symbols: np.ndarray) -> Iterator[_LstmStep]:
        """Run the LSTM in both directions at once. Gates use (1 + tanh x) / 2, which equals sigmoid(2x)."""
        n = self.gates.shape[1] // 4
        state = cell = np.zeros((2, n, symbols.shape[1]), self.gates.dtype)
        ones = np.ones_like(state[:, :1])
        for step_symbols in np.stack([symbols, symbols[::-1]], axis=1):
            inputs = np.concatenate(
                [self.embedding.take(step_symbols, axis=0).mT, state, ones], axis=1
            )
            gates = self.gates @ inputs
            np.tanh(gates, out=gates)
            gates[:, : 3 * n] += 1
            gates[:, : 3 * n] *= 0.5
            prev_cell, cell = cell, gates[:, n : 2 * n] * cell
            cell += gates[:, :n] * gates[:, 3 * n :]
            tanh_cell = np.tanh(cell)
            state = gates[:, 2 * n : 3 * n] * tanh_cell
            yield _LstmStep(inputs, gates, prev_cell, tanh_cell, state)

    def _back_propagate(
        self, symbols: np.ndarray, steps: _LstmStep, d_states: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        embed_dim = self.embedding.shape[1]
        inputs, gates, prev_cell, tanh_cell, _ = steps
        i_gate, f_gate, o_gate, candidate = np.split(gates, 4, axis=2)
        d_state_d_cell = o_gate * (1 - tanh_cell**2)
        derivs = (
            candidate * i_gate * (1 - i_gate),
            prev_cell * f_gate * (1 - f_gate),
            tanh_cell * o_gate * (1 - o_gate),
        )
        d_gates = np.stack(
            [*(2 * deriv for deriv in derivs), i_gate * (1 - candidate**2)], axis=2
        )

        recurrent_weights = self.gates[:, :, embed_dim:-1].mT.copy()
        d_state = 0
        d_cell = 0
        for t in range(len(symbols) - 1, -1, -1):
            d_state = d_state + d_states[t]
            d_cell = d_cell + d_state * d_state_d_cell[t]
            d_gates[t] *= np.stack([d_cell, d_cell, d_state, d_cell], axis=1)
            d_state = recurrent_weights @ d_gates[t].reshape(gates.shape[1:])
            d_cell = d_cell * f_gate[t]

        d_gates = d_gates.reshape(gates.shape)
        d_inputs = self.gates[:, :, :embed_dim].mT @ d_gates
        d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).transpose(1, 0, 2)
        d_embedding = np.column_stack(
            [np.bincount(symbols.ravel(), row.ravel(), N_SYMBOLS) for row in d_embedded]
        )
        return d_embedding, (d_gates @ inputs.mT).sum(axis=0)

    def _crf_loss(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the CRF loss and its emission and transition gradients with the scaled forward-backward algorithm."""
        likelihoods = np.exp(emissions, dtype=np.float64)
        exp_transitions = np.exp(self.transitions, dtype=np.float64)
        forward = likelihoods.copy()
        backward = np.ones_like(likelihoods)
        scales = np.empty(tags.shape)
        for t in range(len(tags)):
            if t:
                forward[t] *= exp_transitions.T @ forward[t - 1]
            scales[t] = forward[t].sum(axis=0)
            forward[t] /= scales[t]
        likelihoods /= scales[:, None]
        for t in range(len(tags) - 1, 0, -1):
            backward[t - 1] = exp_transitions @ (likelihoods[t] * backward[t])

        one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
            emissions.dtype
        )
        observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
        expected_counts = exp_transitions * (
            forward[:-1] @ (likelihoods * backward)[1:].mT
        ).sum(axis=0)
        loss = (
            np.log(scales).sum()
            - (emissions * one_hot).sum()
            - (self.transitions * observed_counts).sum()
        )
        return (
            float(loss),
            (forward * backward - one_hot).astype(emissions.dtype),
            expected_counts - observed_counts,
        )


def train_network(
    symbols: np.ndarray,
    tags: np.ndarray,
    n_tags: int,
    n_hidden: int,
    n_steps: int,
    seed: int,
    batch_size: int = 32,
) -> Network:
    """Train a network on tagged windows using Adam, gradient clipping and a learning rate that decays to zero."""
    rng = np.random.default_rng(seed)
    network = Network.random(n_tags, 8, n_hidden, rng)
    means, variances = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch_idx = rng.integers(symbols.shape[1], size=batch_size)
        _, gradients = network.loss_and_gradients(
            symbols[:, batch_idx], tags[:, batch_idx]
        )
        grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        learning_rate = (
            0.05
            * min(1, 2 * (1 - step / (n_steps + 1)))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, mean, variance in zip(
            network, gradients, means, variances, strict=True
        ):
            clipped = gradient / max(grad_norm, batch_size)
            mean += 0.1 * (clipped - mean)
            variance += 0.01 * (clipped**2 - variance)
            weights -= learning_rate * mean / (np.sqrt(variance) + 1e-8)
    return network
