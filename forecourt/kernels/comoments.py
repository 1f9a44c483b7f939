"""Second moments for all column pairs in a block, using pairwise-complete observations."""

import numpy as np


def pairwise_moments(points: np.ndarray) -> dict[str, np.ndarray]:
    """Compute counts, means, ranges and centred sums of products for the column pairs ``a <= b``."""
    observed = ~np.isnan(points)
    weights = observed.astype(float)
    column_means = np.nansum(points, axis=0) / np.maximum(weights.sum(axis=0), 1)
    centred = np.where(observed, points - column_means, 0.0)

    # Entry [i, j] describes column i over the rows where column j is also observed.
    n = weights.T @ weights
    sums = centred.T @ weights
    mean_offsets = sums / np.maximum(n, 1)
    marginal_stats = {
        "mean": column_means[:, None] + mean_offsets,
        "squares": (centred * centred).T @ weights - sums * mean_offsets,
        "low": _pairwise_min(points, observed),
        "high": -_pairwise_min(-points, observed),
    }

    a, b = np.triu_indices(points.shape[1])
    moments = {
        "a": a,
        "b": b,
        "n": n[a, b],
        "products": (centred.T @ centred - sums * mean_offsets.T)[a, b],
    }
    for name, matrix in marginal_stats.items():
        moments |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
    return moments


def _pairwise_min(points: np.ndarray, observed: np.ndarray) -> np.ndarray:
    is_complete = observed.all(axis=1)
    incomplete_points = points[~is_complete]
    incomplete_observed = observed[~is_complete]
    incomplete_mins = [
        np.fmin.reduce(incomplete_points[mask], axis=0, initial=np.inf)
        for mask in incomplete_observed.T
    ]
    return np.minimum(
        np.array(incomplete_mins), points[is_complete].min(axis=0, initial=np.inf)
    ).T
