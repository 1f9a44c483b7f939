"""Inner-product threshold join between a block of anchors and a shard of rows.

Based on L2AP (Anastasiu and Karypis 2014): by the Cauchy-Schwarz inequality, the unprocessed dimensions contribute
at most the product of the two suffix norms to a score. Bounds are computed in floating point with a tolerance, and
candidate pairs are verified with integer arithmetic, so the join is exact.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.kernels.arrays import iter_slices, to_matrix
from forecourt.llm.kernels.buffers import lengths_to_offsets, expand_runs

# Scores up to this magnitude fit in int64 with some headroom.
MAX_SCORE = 9 * 10**18

# A window selects the top ``n_wanted`` rows with a score between ``threshold`` and ``ceiling``, inclusive.
WINDOW_FIELDS = ["key", "threshold", "ceiling", "n_wanted"]

_BOUND_TOLERANCE = 1e-9
_DIMENSIONS_PER_BAND = 32
_ANCHORS_AT_ONCE = 256
_ROWS_AT_ONCE = 1_024
_VERIFIED_VALUES = 2**20


@dataclass(frozen=True)
class Vectors:
    """Integer vectors with ids and labels. ``tails[i, d]`` is the suffix norm of vector ``i`` from dimension ``d``."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    tails: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> "Vectors":
        """Build vectors with precomputed suffix norms, including 0 for the empty suffix."""
        squares = np.square(values[:, ::-1], dtype=float)
        return cls(
            ids,
            labels,
            values,
            np.sqrt(np.cumulative_sum(squares, axis=1, include_initial=True)[:, ::-1]),
        )

    def __getitem__(self, index: slice) -> "Vectors":
        return Vectors(
            self.ids[index], self.labels[index], self.values[index], self.tails[index]
        )


class InvertedIndex:
    """Posting lists of anchors and their weights, one per band of dimensions.

    Dimensions from an anchor's entry in ``cuts`` onward are not indexed: that suffix cannot reach the threshold
    even against the row with the largest norm. Banding accumulates several dimensions in one matrix product.
    """

    def __init__(
        self, anchors: Vectors, thresholds: np.ndarray, max_row_norm: float
    ) -> None:
        n_dims = anchors.values.shape[1]
        self._margins = _BOUND_TOLERANCE * anchors.tails[:, :1] * max_row_norm
        self.cuts = (
            anchors.tails[:, :n_dims] * max_row_norm + self._margins
            >= thresholds[:, None]
        ).sum(axis=1)
        self._unposted_norms = np.take_along_axis(
            anchors.tails, self.cuts[:, None], axis=1
        )
        weights = np.where(np.arange(n_dims) < self.cuts[:, None], anchors.values, 0.0)
        postings = (
            (band, np.flatnonzero(weights[:, band].any(axis=1)))
            for band in iter_slices(n_dims, _DIMENSIONS_PER_BAND)
        )
        self._postings = [
            (band, anchor_idx, weights[anchor_idx, band])
            for band, anchor_idx in postings
        ]

    def candidates(
        self, rows: Vectors, lower: np.ndarray, upper: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (anchor, row) index pairs whose score may fall within the anchor's lower and upper bounds."""
        partial = np.zeros((len(self.cuts), len(rows.ids)))
        for band, anchor_idx, weights in self._postings:
            partial[anchor_idx] += weights @ rows.values[:, band].T.astype(float)
        suffix_bound = (
            self._unposted_norms * np.ascontiguousarray(rows.tails.T)[self.cuts]
            + self._margins
        )
        return np.nonzero(
            (partial + suffix_bound >= lower[:, None])
            & (partial - suffix_bound <= upper[:, None])
        )


class _ScoreWindows:
    """Tracks the top-k matches in each score window for a batch of anchors."""

    def __init__(self, windows: pa.ChunkedArray) -> None:
        self._per_anchor = pc.list_value_length(windows).to_numpy()
        self._first = lengths_to_offsets(self._per_anchor)[:-1]
        fields = pa.Table.from_struct_array(pc.list_flatten(windows)).select(
            WINDOW_FIELDS
        )
        self._keys, self._lows, self._highs, self._wanted = np.vstack(fields.columns)
        self._finds = np.empty((3, 0), np.int64)

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, per anchor, the minimum and maximum score that any of its windows still accepts."""
        return np.minimum.reduceat(self._lows, self._first), np.maximum.reduceat(
            self._highs, self._first
        )

    def offer(
        self, anchor_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Add scored rows and raise the threshold of full windows. Ids must exceed those of earlier calls."""
        pair_idx, slot = expand_runs(self._per_anchor[anchor_idx])
        candidates = np.array(
            [self._first[anchor_idx[pair_idx]] + slot, scores[pair_idx], ids[pair_idx]]
        )
        in_range = (self._lows[candidates[0]] <= candidates[1]) & (
            candidates[1] <= self._highs[candidates[0]]
        )
        matches = np.hstack([self._finds, candidates[:, in_range]])
        window_idx, score, _ = matches = matches[
            :, np.lexsort([matches[2], -matches[1], matches[0]])
        ]
        remaining_slots = (
            self._wanted[window_idx] - 1 - expand_runs(np.bincount(window_idx))[1]
        )
        self._lows[window_idx[remaining_slots == 0]] = score[remaining_slots == 0] + 1
        self._finds = matches[:, remaining_slots >= 0]

    def finds(self, anchor_ids: np.ndarray) -> pa.Table:
        """Return a table with one row per (window, match) pair."""
        window_idx, score, vec_id = self._finds
        return _build_matches_table(
            anchor_ids.repeat(self._per_anchor)[window_idx],
            self._keys[window_idx],
            score,
            vec_id,
        )


def join_tile(anchors: pa.Table, rows: pa.Table, same_label: bool) -> pa.Table:
    """Return the top matches per anchor window among same-label or different-label rows, excluding self-matches.

    Both tables need ``vec_id``, ``label`` and ``vector`` columns. ``anchors`` also needs ``windows``.
    """
    matches = [_build_matches_table(*np.empty((4, 0), np.int64))]
    if not anchors.num_rows or not rows.num_rows:
        return matches[0]
    anchor_vectors, row_vectors = _align_vectors(anchors, rows.sort_by("vec_id"))
    max_row_norm = row_vectors.tails[:, 0].max()
    for batch in iter_slices(anchors.num_rows, _ANCHORS_AT_ONCE):
        block = anchor_vectors[batch]
        windows = _ScoreWindows(anchors["windows"][batch])
        index = InvertedIndex(block, windows.spans()[0], max_row_norm)
        for chunk in map(
            row_vectors.__getitem__, iter_slices(rows.num_rows, _ROWS_AT_ONCE)
        ):
            anchor_idx, row_idx = pairs = np.array(
                index.candidates(chunk, *windows.spans())
            )
            shares_label = block.labels[anchor_idx] == chunk.labels[row_idx]
            anchor_idx, row_idx = pairs[
                :,
                (shares_label == same_label)
                & (block.ids[anchor_idx] != chunk.ids[row_idx]),
            ]
            windows.offer(
                anchor_idx,
                _compute_exact_scores(block, anchor_idx, chunk, row_idx),
                chunk.ids[row_idx],
            )
        matches.append(windows.finds(block.ids))
    return pa.concat_tables(matches)


def _align_vectors(anchors: pa.Table, rows: pa.Table) -> list[Vectors]:
    """Encode labels with a shared dictionary and sort dimensions by descending weight to keep suffix norms small."""
    labels = (
        pa.chunked_array(anchors["label"].chunks + rows["label"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    matrices = [to_matrix(side["vector"]) for side in (anchors, rows)]
    order = np.argsort(
        -np.prod(
            [np.square(matrix, dtype=float).mean(axis=0) for matrix in matrices], axis=0
        )
    )
    sides = zip(
        (anchors, rows),
        np.split(labels.indices.to_numpy(), [anchors.num_rows]),
        matrices,
        strict=True,
    )
    return [
        Vectors.of(side["vec_id"].to_numpy(), codes, matrix.take(order, axis=1))
        for side, codes, matrix in sides
    ]


def _compute_exact_scores(
    anchors: Vectors, anchor_idx: np.ndarray, rows: Vectors, row_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each pair. Scores that would overflow get a sentinel outside every window."""
    may_overflow = anchors.tails[:, 0].max() * rows.tails[:, 0].max() > MAX_SCORE
    scores = np.empty(len(anchor_idx), np.int64)
    for batch in iter_slices(
        len(anchor_idx), _VERIFIED_VALUES // anchors.tails.shape[1] + 1
    ):
        left = anchors.values[anchor_idx[batch]]
        right = rows.values[row_idx[batch]]
        scores[batch] = np.einsum("ij,ij->i", left, right)
        if may_overflow:
            scores[batch][
                np.abs(np.vecdot(left.astype(float), right.astype(float))) > MAX_SCORE
            ] = (MAX_SCORE + 1)
    return scores


def _build_matches_table(*columns: np.ndarray) -> pa.Table:
    return pa.table(list(columns), names=["vec_id", "key", "score", "found_id"])
