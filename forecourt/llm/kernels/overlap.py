"""Vectorized minimum-overlap checks for pairs of sorted integer sets."""

from dataclasses import dataclass

import numpy as np

from forecourt.kernels.arrays import iter_slices
from forecourt.llm.kernels.buffers import lengths_to_offsets

BITMAP_WORDS = 8

_N_PROBES = 7
_PAIR_BATCH_SIZE = 2**12


@dataclass(frozen=True)
class SortedSets:
    """Non-empty sets stored as sorted slices of one flat array. Indexing does not copy the members."""

    members: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, members: np.ndarray, sizes: np.ndarray) -> "SortedSets":
        """Build sets from consecutive slices of ``members`` with the given sizes."""
        return cls(members, lengths_to_offsets(sizes)[:-1], sizes.astype(np.int64))

    def __getitem__(self, index: slice | np.ndarray) -> "SortedSets":
        return SortedSets(self.members, self.starts[index], self.sizes[index])

    def whole(self, index: int) -> np.ndarray:
        """Return all members of the set at ``index``."""
        start = self.starts[index]
        return self.members[start : start + self.sizes[index]]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the members at ``positions`` (one row per set), clipping to each set's last member."""
        return self.members[
            self.starts[:, None] + np.minimum(positions, self.sizes[:, None] - 1)
        ]

    def count_below(self, values: np.ndarray) -> np.ndarray:
        """Count the members less than each of ``values`` (one row per set) with a vectorized binary search."""
        counts = np.zeros(values.shape, np.int64)
        for power in reversed(range(int(self.sizes.max()).bit_length())):
            counts += (self.at(counts + 2**power - 1) < values) * 2**power
        return np.minimum(counts, self.sizes[:, None])


def parity_bitmap(members: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap signature in which each hashed set member flips one bit (Sandes et al. 2020).

    Shared members flip the same bits, so the Hamming distance between two bitmaps is a lower bound on the size of
    the sets' symmetric difference.
    """
    n_bits = 64 * BITMAP_WORDS
    return np.packbits(np.bincount(members % n_bits, minlength=n_bits) & 1).view(
        np.int64
    )


def hamming_lower_bound(left: SortedSets, right: SortedSets) -> np.ndarray:
    """Return a lower bound on each pair's symmetric difference size, using the suffix filter of Xiao et al. (2008).

    Probes from the left set partition both sets. Corresponding partitions differ by at least their size difference.
    """
    probes = left.at(
        left.sizes[:, None] * np.arange(1, _N_PROBES + 1) // (_N_PROBES + 1)
    )

    def get_partition_sizes(sets: SortedSets) -> np.ndarray:
        """Return partition sizes. Each distinct probe is its own partition; probes may repeat in small sets."""
        starts = sets.count_below(probes)
        ends = starts + (sets.at(starts) == probes)
        boundaries = np.maximum.accumulate(
            np.stack([starts, ends], axis=2).reshape(len(probes), -1), axis=1
        )
        return np.diff(boundaries, axis=1, prepend=0, append=sets.sizes[:, None])

    return np.abs(get_partition_sizes(left) - get_partition_sizes(right)).sum(axis=1)


def has_min_overlap(
    left: SortedSets, right: SortedSets, min_overlap: np.ndarray
) -> np.ndarray:
    """Check if each pair shares at least ``min_overlap`` members, pruning with the suffix filter first."""
    max_distance = left.sizes + right.sizes - 2 * min_overlap
    is_match = np.zeros(len(min_overlap), bool)
    for batch in iter_slices(len(min_overlap), _PAIR_BATCH_SIZE):
        is_match[batch] = (
            hamming_lower_bound(left[batch], right[batch]) <= max_distance[batch]
        )
    for pair in np.flatnonzero(is_match):
        lhs, rhs = left.whole(pair), right.whole(pair)
        is_match[pair] = (
            np.count_nonzero(rhs.take(rhs.searchsorted(lhs), mode="clip") == lhs)
            >= min_overlap[pair]
        )
    return is_match
