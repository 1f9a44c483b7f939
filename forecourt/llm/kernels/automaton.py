"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark 2003)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from forecourt.llm.kernels.buffers import lengths_to_offsets
from forecourt.llm.kernels.words import WordStream

_ROOT_STATE = 0
_LANE_LENGTH = 32


class NgramLevel(NamedTuple):
    """The distinct n-grams of one order in a stream, with their corpus-wide counts."""

    position: np.ndarray
    index_at: np.ndarray
    count: np.ndarray
    follower_count: np.ndarray
    n_followers: np.ndarray


class BackoffAutomaton:
    """The subset of an interpolated Kneser-Ney model that is reachable from one word stream.

    Each state is a history. Each observed n-gram is an arc from its history, weighted by its smoothed probability.
    If no arc matches, the failure arc drops the oldest word and applies the backoff weight (the discounted mass).
    The root has an arc for every word; unseen words have the probability of one extra vocabulary entry.
    """

    def __init__(
        self, stream: WordStream, levels: Sequence[NgramLevel], discount: float
    ) -> None:
        """Build the automaton. ``levels[n]`` holds the n-grams, from the empty history up to the model's order."""
        self._stream = stream
        self._order = len(levels) - 1
        state_offsets = lengths_to_offsets([len(level.position) for level in levels])
        self._start_state = state_offsets[-3] + levels[-2].index_at[0]
        probability = np.array([1 / (levels[0].n_followers[0] + 1)])
        arcs, backoffs, failures = [], [], [[_ROOT_STATE]]
        for n in range(1, self._order + 1):
            ngrams, lower_order = levels[n], levels[n - 1]
            history = lower_order.index_at[ngrams.position - 1]
            suffix = lower_order.index_at[ngrams.position]
            total = np.maximum(lower_order.follower_count, 1)
            backoff = np.where(
                lower_order.n_followers > 0,
                discount * lower_order.n_followers / total,
                1,
            )
            discounted = np.maximum(ngrams.count - discount, 0) / total[history]
            probability = discounted + backoff[history] * probability[suffix]
            backoffs.append(backoff)
            failures.append(state_offsets[n - 1] + suffix)

            seen = np.flatnonzero((ngrams.count > 0) | (n == 1))
            keys = self._arc_key(
                state_offsets[n - 1] + history[seen],
                stream.symbols[ngrams.position[seen]],
            )
            targets = state_offsets[n] + seen if n < self._order else failures[-1][seen]
            key_order = np.argsort(keys)
            arcs.append(
                (
                    keys[key_order],
                    targets[key_order],
                    np.log10(probability[seen[key_order]]),
                )
            )
        self._keys, self._targets, self._weights = map(
            np.concatenate, zip(*arcs, strict=True)
        )
        self._failures = np.concatenate(failures[:-1])
        self._failure_weights = np.log10(np.concatenate(backoffs))

    def traverse(self) -> np.ndarray:
        """Return the log10 probability of every symbol in the stream, in a single left-to-right pass.

        The stream is split into lanes that advance in lockstep. A state depends only on the last ``order - 1``
        symbols, so each lane starts that many symbols early to reach the correct initial state.
        """
        symbols = self._stream.symbols
        n_warmup = self._order - 1
        lane_starts = np.arange(0, len(symbols), _LANE_LENGTH)
        states = np.full(len(lane_starts), _ROOT_STATE)
        steps = range(-n_warmup, _LANE_LENGTH)
        weights = [
            self._advance(states, symbols.take(lane_starts + step, mode="clip"))
            for step in steps
        ]
        return np.column_stack(weights[n_warmup:]).ravel()[: len(symbols)]

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Transition each state on its symbol, in place, and return the accumulated arc weights."""
        weights = np.zeros(len(states))
        is_start = symbols == self._stream.start_symbol
        states[is_start] = self._start_state
        lanes = np.flatnonzero(~is_start)
        while len(lanes):
            # Looking up arcs in key order causes far fewer cache misses.
            lanes = lanes[np.argsort(self._arc_key(states[lanes], symbols[lanes]))]
            current_states = states[lanes]
            lookup_keys = self._arc_key(current_states, symbols[lanes])
            arc = np.minimum(
                np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
            )
            is_match = self._keys[arc] == lookup_keys
            weights[lanes] += np.where(
                is_match, self._weights[arc], self._failure_weights[current_states]
            )
            states[lanes] = np.where(
                is_match, self._targets[arc], self._failures[current_states]
            )
            lanes = lanes[~is_match]
        return weights

    def _arc_key(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return states * self._stream.n_symbols + symbols
