"""Shared test helpers, including brute-force reference implementations of the distributed algorithms."""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.tables import table_path


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted so that their order is independent of the query plan."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    return a == b


@contextmanager
def started_together(
    work: Callable, keys: Iterable[Hashable]
) -> Iterator[dict[Hashable, Future]]:
    """Run ``work`` for each key in a thread pool. Small Spark jobs are mostly idle, so concurrency saves minutes."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {key: pool.submit(work, key) for key in keys}
    finally:
        pool.shutdown(cancel_futures=True)


def get_cached_rdd_ids(spark: SparkSession) -> set[int]:
    """Return the IDs of all RDDs marked as persistent."""
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, table_name))


def standardize(
    train_pdf: pd.DataFrame, columns: Iterable[str], pdf: pd.DataFrame | None = None
) -> np.ndarray:
    """Return z-scores for ``pdf`` (default: ``train_pdf``) using training statistics, with 0 for missing values."""
    train_features = train_pdf[list(columns)].astype(float)
    features = train_features if pdf is None else pdf[list(columns)].astype(float)
    std = train_features.std(ddof=0).where(train_features.min() < train_features.max())
    return ((features - train_features.mean()) / std).fillna(0.0).to_numpy()


def nan_rms_distances(
    point: np.ndarray, donors: np.ndarray, target_idx: int
) -> np.ndarray:
    """Return the RMS distance to each donor, or infinity if it lacks the target or shares no observed feature."""
    squared_diffs = (donors - point) ** 2
    n_shared = (~np.isnan(squared_diffs)).sum(axis=1)
    distances = np.sqrt(np.nansum(squared_diffs, axis=1) / np.maximum(n_shared, 1))
    return np.where(
        (n_shared > 0) & ~np.isnan(donors[:, target_idx]), distances, np.inf
    )


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the silhouette coefficient of each point by brute force."""
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels, strict=True)):
        dist_sums = np.bincount(labels, np.linalg.norm(points - point, axis=1))
        if sizes[label] > 1:
            intra_dist = dist_sums[label] / (sizes[label] - 1)
            inter_dist = np.delete(dist_sums / sizes, label).min()
            scores[i] = (
                (inter_dist - intra_dist) / max(intra_dist, inter_dist)
                if max(intra_dist, inter_dist)
                else 0.0
            )
    return scores


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids) ** 2).sum(axis=2)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia across ``n_init`` runs of standard k-means++."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_dists = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())
                    ],
                ]
            )
        for _ in range(40):
            centroids = cluster_means(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    return 1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)
