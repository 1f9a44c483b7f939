"""Blockwise suffix sorting with a difference cover (Kärkkäinen 2007).

Only a sample of the suffixes is fully ranked. The cover guarantees that, for any two positions, some common
shift of less than one period moves both into the sample. Suffixes are therefore sorted by at most one period of
bytes, and any remaining tie is broken by comparing two sample ranks, regardless of the common prefix length.
"""

from collections.abc import Iterator

import numpy as np

from forecourt.llm.kernels.buffers import run_start_mask

# A minimum difference cover modulo 32: every residue is the difference of two of its members.
PERIOD = 32
DIFFERENCE_COVER = np.array([0, 1, 2, 3, 7, 11, 19])

_RESIDUES = np.arange(PERIOD)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)
_IS_SAMPLED_AFTER_SHIFT = np.isin(
    (_RESIDUES[:, None] + _RESIDUES) % PERIOD, DIFFERENCE_COVER
)
_COMMON_SHIFT = (_IS_SAMPLED_AFTER_SHIFT[:, None] & _IS_SAMPLED_AFTER_SHIFT).argmax(
    axis=2
)


def sliding_64bit_view(text: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of the 64-bit value at every byte offset. The text is zero-padded by two periods."""
    padded = np.concatenate([text, np.zeros(2 * PERIOD + 8, np.uint8)])
    return np.ndarray(len(text) + 2 * PERIOD, dtype, padded, strides=(1,))


class SuffixSorter:
    """Sorts suffixes of one text, holding only the sample's ranks and one bucket in memory."""

    def __init__(self, text: np.ndarray) -> None:
        self._length = len(text)
        self._bytes = sliding_64bit_view(text, ">u8")
        sample = (np.arange(0, len(text), PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        self._ranks = np.zeros(len(sample), np.int32)
        self._rank_sample(sample[sample < len(text)])

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int = 2**16
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in buckets. Suffixes with the same 8-byte prefix share a bucket."""
        prefixes = self._bytes[positions].astype(np.uint64)
        splitters = np.unique(np.sort(prefixes[::16])[:: max(1, bucket_size // 16)])[1:]
        bucket_ids = np.searchsorted(splitters, prefixes, side="right").astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket_id in range(len(splitters) + 1):
            order = self._sort_by_one_period(positions[bucket_ids == bucket_id])
            self._break_ties(order)
            yield order.suffixes

    def shares_prefix(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Check if each suffix shares its first ``length`` bytes with the previous one. Requires ``length >= 8``."""
        matches = np.arange(1, len(suffixes))
        for offset in (length - 8, *range(0, length - 8, 8)):
            matches = matches[
                self._bytes[suffixes[matches] + offset]
                == self._bytes[suffixes[matches - 1] + offset]
            ]
        return np.bincount(matches, minlength=len(suffixes)) > 0

    def _sort_by_one_period(self, positions: np.ndarray) -> "_PartialOrder":
        order = _PartialOrder(positions, self._bytes[positions].astype(np.uint64))
        for offset in range(8, PERIOD, 4):
            order.refine(
                self._bytes[order.suffixes[order.tied] + offset] >> np.uint64(32)
            )
        return order

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sample by prefix doubling. Offsets are multiples of the period, so lookups stay in the sample."""
        order = self._sort_by_one_period(sample)
        changed, depth = np.arange(len(sample)), PERIOD
        while len(changed):
            group_starts = np.maximum.accumulate(
                np.where(order.heads[changed], changed, 0)
            )
            self._ranks[_sample_index(order.suffixes[changed])] = group_starts
            changed = order.tied
            next_ranks = self._rank(order.suffixes[changed] + depth)
            order.refine(next_ranks - next_ranks.min(initial=0))
            depth *= 2

    def _break_ties(self, order: "_PartialOrder") -> None:
        """Quicksort all tied groups at once. Comparing a suffix with its pivot takes two rank lookups."""
        while len(order.tied):
            suffixes = order.suffixes[order.tied]
            group_starts = np.flatnonzero(order.heads[order.tied])
            sizes = np.diff(group_starts, append=len(suffixes))
            pivot = np.repeat(suffixes[group_starts + sizes // 2], sizes)
            shift = _COMMON_SHIFT[suffixes % PERIOD, pivot % PERIOD]
            order.refine(
                np.sign(self._rank(suffixes + shift) - self._rank(pivot + shift)) + 1
            )

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks of sample positions. Ranks past the end are negative so that shorter suffixes sort first."""
        ranks = self._ranks.take(_sample_index(positions), mode="clip")
        return np.where(positions < self._length, ranks, self._length - 1 - positions)


class _PartialOrder:
    """Partially sorted suffixes. ``heads`` marks each equal-key group's start; ``tied`` holds unresolved indices."""

    def __init__(self, suffixes: np.ndarray, keys: np.ndarray) -> None:
        self.suffixes = suffixes.copy()
        self.heads = np.ones(len(keys), bool)
        self.tied = np.arange(len(keys))
        self._sort_tied(keys)

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tied group by 32-bit ``keys``, one per tied suffix."""
        group_ids = np.cumsum(self.heads[self.tied], dtype=np.uint64)
        self._sort_tied(group_ids << np.uint64(32) | keys.astype(np.uint64, copy=False))

    def _sort_tied(self, keys: np.ndarray) -> None:
        order = np.argsort(keys)
        is_group_start = run_start_mask(keys[order])
        self.suffixes[self.tied], self.heads[self.tied] = (
            self.suffixes[self.tied[order]],
            is_group_start,
        )
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[positions % PERIOD]
    )
