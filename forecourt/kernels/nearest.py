"""Nearest-neighbour donor search within a block, by mean squared difference over jointly observed coordinates."""

import numpy as np

from forecourt.kernels.arrays import group_indices, iter_slices
from forecourt.kernels.regions import (
    assign_regions,
    build_kd_tree,
    find_regions_in_radius,
)

_REGION_ROWS = 384
_PAIR_BATCH_SIZE = 65_536

# Relative to the squared inputs of a matrix product, and well above its rounding error.
_DOT_PRODUCT_TOLERANCE = 1e-12


def find_nearest_donors(
    points: np.ndarray,
    target_axes: np.ndarray,
    radius: np.ndarray,
    donors: np.ndarray,
    k: int,
    radius_factor: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each point's ``k`` nearest donors within ``radius`` that have a value on its target axis.

    Returns mean squared differences and donor indices, nearest first, with ties broken by the lower
    donor index. If fewer than ``k`` donors qualify, the remaining distances are infinite.
    """
    knn_distances = np.full((len(points), k), np.inf)
    knn_indices = np.zeros((len(points), k), dtype=np.int64)
    if not len(points) or not len(donors):
        return knn_distances, knn_indices

    # Small regions are only worth the overhead when there are many query points.
    leaf_size = _REGION_ROWS * max(1.0, np.sqrt(len(donors) / len(points)) / 3)
    tree, regions = build_kd_tree(
        donors, leaf_size, useful=~np.isnan(points).all(axis=0)
    )
    radius = radius.copy()
    search_radius = radius * radius_factor

    def search_region(donor_rows: np.ndarray, query_rows: np.ndarray) -> None:
        if not len(query_rows):
            return
        region = _DonorRegion(donors[donor_rows])
        for batch_slice in iter_slices(
            len(query_rows), max(1, _PAIR_BATCH_SIZE // len(donor_rows))
        ):
            rows = query_rows[batch_slice]
            query_idx, donor_idx = region.shortlist(
                points[rows], target_axes[rows], radius[rows], k
            )
            query_idx = rows[query_idx]
            donor_idx = donor_rows[donor_idx]
            distances = np.nanmean(
                np.square(points[query_idx] - donors[donor_idx]), axis=1
            )
            in_radius = distances <= radius[query_idx]
            updated_rows = _merge_neighbours(
                knn_distances,
                knn_indices,
                query_idx[in_radius],
                donor_idx[in_radius],
                distances[in_radius],
            )
            radius[updated_rows] = np.minimum(
                radius[updated_rows], knn_distances[updated_rows, -1]
            )
            search_radius[updated_rows] = radius[updated_rows] * radius_factor

    initial_regions = assign_regions(tree, points, use_blanks=False)
    for region_id, query_rows in group_indices(initial_regions):
        search_region(regions[region_id], query_rows)
    for region_id, query_rows in find_regions_in_radius(tree, points, search_radius):
        if len(regions[region_id]):
            search_region(
                regions[region_id], query_rows[initial_regions[query_rows] != region_id]
            )
    return knn_distances, knn_indices


class _DonorRegion:
    """Precomputed donor terms for answering radius queries with a single matrix product.

    Axes observed in every donor are collapsed into one term of the product, as are axes observed in every query point.
    """

    def __init__(self, donors: np.ndarray) -> None:
        self._has = ~np.isnan(donors)
        self._origin = np.where(self._has[0], donors[0], 0.0)
        self._offsets = np.where(self._has, donors - self._origin, 0.0)
        self._squares = np.square(self._offsets)
        self._largest = self._squares.sum(axis=1).max()
        self._is_gappy, self._presence = _presence(self._has)

    def shortlist(
        self, points: np.ndarray, target_axes: np.ndarray, radius: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and donor indices of candidate pairs that may be within the radius and the ``k`` nearest.

        Matrix products are fast but introduce rounding error. The caller recomputes candidate distances
        directly, so that identical points have a distance of exactly 0 and identical donors tie exactly.
        """
        observed = ~np.isnan(points)
        offsets = np.where(observed, points - self._origin, 0.0)
        squares, (has_missing, presence) = np.square(offsets), _presence(observed)
        donor_terms = np.hstack(
            [
                self._presence,
                self._offsets,
                _collapse_complete_axes(self._squares, has_missing),
            ]
        ).T

        def compute_excess(threshold: np.ndarray | float) -> np.ndarray:
            """For each pair, sum (squared difference - ``threshold``) over the jointly observed axes."""
            return (
                np.hstack(
                    [
                        _collapse_complete_axes(
                            squares - threshold * observed, self._is_gappy
                        ),
                        -2 * offsets,
                        presence,
                    ]
                )
                @ donor_terms
            )

        if len(self._has) > k and np.isinf(radius).any():
            n_shared = (
                _collapse_complete_axes(observed, self._is_gappy) @ self._presence.T
            ) * self._has.T[target_axes]
            approx_distances = np.divide(
                compute_excess(0.0),
                n_shared,
                out=np.full_like(n_shared, np.inf),
                where=n_shared > 0,
            )
            radius = np.fmin(
                radius, np.partition(approx_distances, k - 1, axis=1)[:, k - 1]
            )
        is_unbounded = np.isinf(radius)
        threshold = np.where(is_unbounded, 0.0, radius)
        threshold += _DOT_PRODUCT_TOLERANCE * (
            squares.sum(axis=1) + self._largest + observed.shape[1] * np.abs(threshold)
        )
        outside_radius = compute_excess(threshold[:, None]) > 0
        outside_radius[is_unbounded] = False

        query_idx, donor_idx = np.divmod(
            np.flatnonzero(~outside_radius), len(self._has)
        )
        is_eligible = self._has[donor_idx, target_axes[query_idx]] & (
            observed[query_idx] & self._has[donor_idx]
        ).any(axis=1)
        return query_idx[is_eligible], donor_idx[is_eligible]


def _presence(observed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of axes with missing values and their 0/1 presence matrix, plus a column of ones for the rest."""
    has_missing = ~observed.all(axis=0)
    return has_missing, np.column_stack(
        [observed[:, has_missing], np.ones(len(observed))]
    )


def _collapse_complete_axes(values: np.ndarray, has_missing: np.ndarray) -> np.ndarray:
    """Keep the columns flagged in ``has_missing`` and sum the rest into one trailing column."""
    return np.column_stack(
        [values[:, has_missing], values @ (~has_missing).astype(float)]
    )


def _merge_neighbours(
    knn_distances: np.ndarray,
    knn_indices: np.ndarray,
    query_idx: np.ndarray,
    donor_idx: np.ndarray,
    distances: np.ndarray,
) -> np.ndarray:
    """Merge candidate pairs into the nearest-neighbour arrays in place and return the affected query indices."""
    rows = np.unique(query_idx)
    k = knn_distances.shape[1]
    query_idx = np.concatenate([rows.repeat(k), query_idx])
    donor_idx = np.concatenate([knn_indices[rows].ravel(), donor_idx])
    distances = np.concatenate([knn_distances[rows].ravel(), distances])
    order = np.lexsort((donor_idx, distances, query_idx))
    top_k = order[np.searchsorted(query_idx[order], rows)[:, None] + np.arange(k)]
    knn_distances[rows], knn_indices[rows] = distances[top_k], donor_idx[top_k]
    return rows
