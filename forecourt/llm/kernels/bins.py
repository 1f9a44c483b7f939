"""Bin packing on a histogram of lengths, by linear grouping (Fernandez de la Vega and Lueker 1981).

Identical bins are run-length encoded, so runtime and plan size depend on the capacity, not the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9


class Placement(NamedTuple):
    """An assignment of equal-length items, starting at ``first_rank``, to consecutive bins.

    Each bin receives ``per_bin`` items, starting at ``offset`` within the bin.
    """

    length: int
    first_rank: int
    n_items: int
    first_bin: int
    per_bin: int
    offset: int


class _BinRun(NamedTuple):
    """Consecutive bins with the same remaining capacity."""

    room: int
    first_bin: int
    n_bins: int


def plan_bins(
    counts: np.ndarray, n_groups: int, max_small_length: int
) -> list[Placement]:
    """Pack ``counts[length]`` items of each length into bins of capacity ``len(counts) - 1``.

    Items longer than ``max_small_length`` are split into ``n_groups`` equal-count groups and rounded up to their
    group's maximum length. A linear program finds the best bin configurations for those few sizes. The actual
    lengths then replace the rounded ones, and all remaining items are packed with best-fit decreasing.
    """
    capacity = len(counts) - 1
    plan = _Plan(counts)
    large_lengths = np.array(
        [
            length
            for length in range(capacity - 1, max_small_length, -1)
            if counts[length]
        ],
        int,
    )
    if len(large_lengths):
        rank_ends = np.cumsum(counts[large_lengths])
        group_starts = rank_ends[-1] * np.arange(n_groups) // n_groups
        max_indices, first_group = np.unique(
            np.searchsorted(rank_ends, group_starts, side="right"), return_index=True
        )
        next_rank = group_starts[first_group]
        demand = np.diff(next_rank, append=rank_ends[-1])
        for configuration, n_bins in solve_cutting_stock(
            large_lengths[max_indices], demand, capacity
        ):
            runs = [plan.open(n_bins)]
            for group in np.repeat(np.arange(len(demand)), configuration):
                runs = _assign_large_items(
                    plan, runs, large_lengths, rank_ends, next_rank[group]
                )
                next_rank[group] += n_bins
            plan.keep_open(runs)
    for length in range(capacity, 0, -1):
        plan.best_fit(length)
    return plan.placements


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return bin configurations and their counts, rounded down, using column generation (Gilmore and Gomory 1961).

    The simplex basis stays feasible, so hitting the pivot limit may use extra bins but never drops an item.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.linalg.inv(basis)
    for _ in range(20 * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + 1e-6:
            break
        direction = inverse @ entering
        usage = inverse @ demand
        leaving = np.argmin(
            np.where(
                direction > _TOLERANCE,
                usage / np.maximum(direction, _TOLERANCE),
                np.inf,
            )
        )
        basis[:, leaving], pivot_row = entering, inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving] = pivot_row

    solution, remaining = [], demand.copy()
    for configuration, usage in zip(basis.T, inverse @ demand, strict=True):
        is_used = configuration > 0
        if (
            n_bins := min(
                int(usage + 1e-6),
                int((remaining[is_used] // configuration[is_used]).min()),
            )
        ) > 0:
            solution.append((configuration, n_bins))
            remaining -= n_bins * configuration
    return solution


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack and return the item count for each size.

    The dynamic programming table is filled in chunks as long as the smallest size.
    """
    min_size = sizes.min()
    configuration = np.zeros(len(sizes), int)
    value = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + min_size)])
    windows = np.lib.stride_tricks.sliding_window_view(value, min_size)
    for index in range(capacity + min_size, 2 * capacity + 1, min_size):
        value[index : index + min_size] = (
            windows[index - sizes] + prices[:, None]
        ).max(axis=0, initial=0)
    index = 2 * capacity
    while value[index] > 0:
        best = np.argmax(value[index - sizes] + prices)
        configuration[best] += 1
        index -= sizes[best]
    return configuration


def _assign_large_items(
    plan: "_Plan",
    runs: list[_BinRun],
    lengths: np.ndarray,
    rank_ends: np.ndarray,
    rank: int,
) -> list[_BinRun]:
    """Assign one large item to each bin in ``runs``, in descending order of length, starting at ``rank``."""
    assigned_runs = []
    for run in runs:
        while run.n_bins:
            index = np.searchsorted(rank_ends, rank, side="right")
            assigned, run = plan.put(
                run,
                int(lengths[index]),
                min(run.n_bins, int(rank_ends[index] - rank)),
                1,
            )
            assigned_runs.append(assigned)
            rank += assigned.n_bins
    return assigned_runs


class _Plan:
    """Packing state: the placements so far and the open bin runs, sorted by ascending remaining capacity."""

    def __init__(self, counts: np.ndarray) -> None:
        self.placements: list[Placement] = []
        self._counts = counts
        self._capacity = len(counts) - 1
        self._n_bins = 0
        self._n_placed = Counter()
        self._open = []

    def open(self, n_bins: int) -> _BinRun:
        """Allocate a run of empty bins."""
        self._n_bins += n_bins
        return _BinRun(self._capacity, self._n_bins - n_bins, n_bins)

    def put(
        self, run: _BinRun, length: int, n_bins: int, per_bin: int
    ) -> tuple[_BinRun, _BinRun]:
        """Add items to the first ``n_bins`` bins of a run, and return those bins and the unchanged remainder."""
        rank = self._n_placed[length]
        offset = self._capacity - run.room
        self.placements.append(
            Placement(length, rank, n_bins * per_bin, run.first_bin, per_bin, offset)
        )
        self._n_placed[length] += n_bins * per_bin
        assigned = _BinRun(run.room - per_bin * length, run.first_bin, n_bins)
        return assigned, _BinRun(run.room, run.first_bin + n_bins, run.n_bins - n_bins)

    def keep_open(self, runs: list[_BinRun] | tuple[_BinRun, ...]) -> None:
        """Make runs with remaining capacity available to ``best_fit``."""
        for run in runs:
            if run.room and run.n_bins:
                insort(self._open, run)

    def best_fit(self, length: int) -> None:
        """Place all remaining items of this length using best fit, opening new bins as needed."""
        while n_remaining := int(self._counts[length]) - self._n_placed[length]:
            best_index = bisect_left(self._open, (length,))
            if best_index < len(self._open):
                run = self._open.pop(best_index)
            else:
                run = self.open(-(-n_remaining // (self._capacity // length)))
            per_bin = min(run.room // length, n_remaining)
            self.keep_open(
                self.put(run, length, min(run.n_bins, n_remaining // per_bin), per_bin)
            )
