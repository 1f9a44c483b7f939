"""Inverted file (IVF) partitioning: fit cells by spherical k-means on a sample, and select the cells to probe."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MIN_ROWS_PER_CELL = 16
_KMEANS_ITERATIONS = 8
_TRIAL_QUERIES = 1_000
_SCORE_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class Cells:
    """A unit-length centroid for each cell, and the number of nearest cells to probe per query."""

    centres: np.ndarray
    n_probes: int

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int, k: int, coverage: float) -> "Cells":
        """Fit at most ``n_cells`` centroids and tune the probe count to reach the target recall ``coverage``.

        Recall is measured by querying the rest of the sample with held-out rows for their top ``k`` inner products.
        Clustered vectors therefore need few probes, while uniformly distributed vectors need nearly all cells.
        """
        sample = np.random.default_rng(0).permutation(np.unique(sample, axis=0))
        n_cells = min(n_cells, len(sample) // _MIN_ROWS_PER_CELL)
        if n_cells < 2:
            return cls(_normalise_vectors(sample[:1]), 1)
        holdout, train = np.split(sample, [min(_TRIAL_QUERIES, len(sample) // 4)])
        centroids = _spherical_kmeans(_normalise_vectors(train), n_cells)

        k, candidates = min(k, len(train)), train / np.abs(train).max()
        neighbours = np.vstack(
            [
                np.argpartition(-scores, k - 1)[:, :k].copy()
                for scores in _iter_score_batches(holdout, candidates)
            ]
        )
        cell_ranks = np.vstack(
            [
                np.argsort(_argsort_descending(scores))
                for scores in _iter_score_batches(holdout, centroids)
            ]
        )
        required_probes = 1 + np.take_along_axis(
            cell_ranks, _nearest(train, centroids)[neighbours], axis=1
        )
        return cls(
            centroids, int(np.quantile(required_probes, coverage, method="higher"))
        )

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the cell with the nearest centroid."""
        return _nearest(vectors, self.centres)

    def visits(
        self, queries: np.ndarray, sizes: np.ndarray, least_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of cells each query probes, and a flat array of those cell ids.

        A query probes more than ``n_probes`` cells if needed for their ``sizes`` to total at least ``least_rows``.
        """
        counts, cells = [], []
        for ranked in map(
            _argsort_descending, _iter_score_batches(queries, self.centres)
        ):
            rows_before = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
            is_probed = (np.arange(len(sizes)) < self.n_probes) | (
                rows_before < least_rows
            )
            counts.append(is_probed.sum(axis=1))
            cells.append(ranked[is_probed])
        return np.concatenate(counts), np.concatenate(cells)


def _spherical_kmeans(points: np.ndarray, n_cells: int) -> np.ndarray:
    """Fit centroids with k-means++ seeding (Arthur and Vassilvitskii 2007), so near-duplicates get few centroids."""
    rng = np.random.default_rng(0)
    min_distances = np.full(len(points), 2.0)
    centroids = np.empty((n_cells, points.shape[1]), np.float32)
    for cell in range(n_cells):
        centroids[cell] = points[
            rng.choice(len(points), p=min_distances / min_distances.sum())
        ]
        min_distances = np.minimum(
            min_distances, np.maximum(1 - points @ centroids[cell], 1e-9)
        )
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest(points, centroids), points)
        has_members = sums.any(axis=1)
        centroids[has_members] = _normalise_vectors(sums[has_members])
    return centroids


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return L2-normalised float32 vectors. Inputs are rescaled first to avoid overflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _iter_score_batches(
    vectors: np.ndarray, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of inner products between the normalised vectors and all ``candidates``."""
    batch_size = max(1, _SCORE_BATCH_SIZE // max(candidates.shape))
    for start in range(0, len(vectors), batch_size):
        yield _normalise_vectors(vectors[start : start + batch_size]) @ candidates.T


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [scores.argmax(axis=1) for scores in _iter_score_batches(vectors, centroids)]
    )


def _argsort_descending(scores: np.ndarray) -> np.ndarray:
    return np.argsort(-scores, axis=1, kind="stable")
