"""Find maximal repetitions in a batch of texts: split at rare words until convergence, then scan lags.

All texts in a batch are processed together as one array of word ids.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from forecourt.llm.kernels.buffers import (
    to_binary_column,
    flatten_bytes,
    distinct,
    lengths_to_offsets,
    expand_runs,
)

RUN_FIELDS = ("start", "length", "period")

# Prose converges in a few passes, but adversarial input can shrink by just two words per pass. Segments that have
# not converged by this limit go to the lag scan as they are, which finds the same runs.
_MAX_PASSES = 64

# A Mersenne prime and one of its primitive roots, for Karp-Rabin fingerprints.
_MODULUS, _BASE = 2**31 - 1, 48_271


@dataclass(frozen=True)
class RunFinder:
    """Finds runs of at least ``min_length`` words whose period repeats at least ``min_repeats`` times."""

    min_length: int
    min_repeats: int

    def describe(self, texts: pa.Array | pa.ChunkedArray) -> pa.StructArray:
        """Return ``n_words``, ``runs`` (sorted by start and period) and the ``collapsed`` text for each input."""
        data, n_bytes = flatten_bytes(texts)
        byte_bounds = lengths_to_offsets(n_bytes)
        words, word_ends = _encode_words(data, byte_bounds)
        word_bounds = np.searchsorted(word_ends, byte_bounds, side="right")
        start, length, period = self.find(words, np.diff(word_bounds))

        run_bounds = np.searchsorted(start, word_bounds)
        rel_start = start - np.repeat(word_bounds[:-1], np.diff(run_bounds))
        runs = pa.ListArray.from_arrays(
            run_bounds,
            pa.StructArray.from_arrays([rel_start, length, period], RUN_FIELDS),
        )
        collapsed = _remove_byte_ranges(
            data,
            byte_bounds,
            word_ends[start + period - 1],
            word_ends[start + length - 1],
        )
        return pa.StructArray.from_arrays(
            [np.diff(word_bounds), runs, collapsed], ["n_words", "runs", "collapsed"]
        )

    def find(self, words: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return run starts, lengths and periods, sorted by start and period. ``n_words`` holds each text's length."""
        starts, lengths = self.stable_segments(words, n_words)
        segment, offset = expand_runs(lengths)
        positions = starts[segment] + offset
        runs = self._scan_lags(words[positions], lengths)
        runs[0] = positions[runs[0]]
        return runs[:, np.lexsort([runs[2], runs[0]])]

    def stable_segments(self, words: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the starts and lengths of the segments that can contain a run.

        Every word in a run occurs at least ``min_repeats`` times within it, so segments are split at less frequent
        words. Splitting is iterative because it can make more words rare in the resulting segments.
        """
        vocab_size = int(words.max(initial=0)) + 1
        stable = []
        pending = np.array([lengths_to_offsets(n_words)[:-1], n_words])
        while pending.size and len(stable) < _MAX_PASSES:
            starts, lengths = pending[:, pending[1] >= self.min_length]
            segment, offset = expand_runs(lengths)
            positions = starts[segment] + offset
            *_, group_ids = distinct(segment * vocab_size + words[positions])
            first, size = _find_true_runs(
                np.bincount(group_ids)[group_ids] >= self.min_repeats, offset == 0
            )
            subsegments = np.array([positions[first], size])
            is_unchanged = size == lengths[segment[first]]
            stable.append(subsegments[:, is_unchanged])
            pending = subsegments[:, ~is_unchanged]
        return np.hstack([*stable, pending])

    def _scan_lags(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Scan every feasible lag of each consecutive segment, in ``O(n log n)`` time for ``n`` words.

        When split into lag-sized blocks, a run of three periods contains two equal adjacent blocks. Fingerprints
        locate these candidates, and words are compared only around them. Lags are processed in batches of
        doubling size, so a run is found before the multiples of its period, which are then skipped.
        """
        bounds = lengths_to_offsets(lengths)
        max_lag = lengths // self.min_repeats
        fingerprints = _RollingHash(words)
        runs = [np.empty((3, 0), np.int64)]
        covered_end = np.zeros(len(words), np.int64)
        for power in range(int(max_lag.max(initial=0)).bit_length()):
            min_lag = 2**power
            segments, lag_offset = expand_runs(
                np.clip(max_lag - min_lag + 1, 0, min_lag)
            )
            scan_idx, block_idx = expand_runs(
                lengths[segments] // (min_lag + lag_offset) - 1
            )
            segment = segments[scan_idx]
            lag = min_lag + lag_offset[scan_idx]
            start = bounds[segment] + block_idx * lag
            is_candidate = fingerprints.may_repeat(start, lag) & (
                covered_end[start] < start + 2 * lag
            )

            first, n_blocks = _find_true_runs(is_candidate, block_idx == 0)
            segment = segment[first]
            lag = lag[first]
            start = start[first]
            low = np.maximum(start - lag, bounds[segment])
            high = np.minimum(start + (n_blocks + 1) * lag, bounds[segment + 1] - lag)
            runs.append(self._compare(words, low, high, lag))
            np.maximum.at(covered_end, runs[-1][0], runs[-1][0] + runs[-1][1])
            covered_end = np.maximum.accumulate(covered_end)
        return np.hstack(runs)

    def _compare(
        self, words: np.ndarray, low: np.ndarray, high: np.ndarray, lag: np.ndarray
    ) -> np.ndarray:
        """Find runs by comparing the words in ``[low, high)`` with those ``lag`` positions later."""
        window, offset = expand_runs(high - low)
        positions = low[window] + offset
        first, n_equal = _find_true_runs(
            words[positions] == words[positions + lag[window]], offset == 0
        )
        period = lag[window[first]]
        is_long_enough = n_equal + period >= np.maximum(
            self.min_length, self.min_repeats * period
        )
        return np.array([positions[first], n_equal + period, period])[:, is_long_enough]


class _RollingHash:
    """Compares word ranges by hash in constant time, with possible false positives but no false negatives."""

    def __init__(self, words: np.ndarray) -> None:
        self._powers = np.ones(1, np.int64)
        while len(self._powers) < len(words):
            multiplier = pow(_BASE, len(self._powers), _MODULUS)
            self._powers = np.append(self._powers, self._powers * multiplier % _MODULUS)
        self._sums = lengths_to_offsets(words * self._powers[: len(words)] % _MODULUS)

    def may_repeat(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return whether the ``size`` words at ``start`` have the same hash as the next ``size`` words."""
        start_sum = self._sums[start]
        mid_sum = self._sums[start + size]
        end_sum = self._sums[start + 2 * size]
        return (
            (mid_sum - start_sum) % _MODULUS * self._powers[size] - (end_sum - mid_sum)
        ) % _MODULUS == 0


def _find_true_runs(
    mask: np.ndarray, is_boundary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run of true values, splitting runs at boundaries."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1] & ~is_boundary[1:]
    first = np.flatnonzero(mask & ~continues[:-1])
    last = np.flatnonzero(mask & ~continues[1:])
    return first, last - first + 1


def _encode_words(
    data: np.ndarray, byte_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return each word's dictionary-encoded id and exclusive end byte offset."""
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[byte_bounds] = True
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    start, size = _find_true_runs(in_word, is_text_start[:-1])
    return (
        to_binary_column(data[in_word], lengths_to_offsets(size))
        .dictionary_encode()
        .indices.to_numpy(),
        start + size,
    )


def _remove_byte_ranges(
    data: np.ndarray, byte_bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given byte ranges removed. Ranges may overlap."""
    deltas = np.zeros(len(data) + 1, np.int8)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    is_removed = np.cumsum(deltas[:-1], dtype=np.int16) > 0
    bounds = byte_bounds - np.searchsorted(np.flatnonzero(is_removed), byte_bounds)
    return to_binary_column(data[~is_removed], bounds).view(pa.string())
