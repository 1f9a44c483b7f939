"""A k-d tree (Friedman et al. 1977) that partitions points with missing values into regions.

A node is either a region ID (leaf) or a tuple ``(axis, threshold, left, right, missing)``. Points with no value
on the split axis go to the third child, so that the first two give valid lower bounds on distance.
"""

from collections.abc import Iterator

import numpy as np

Node = int | tuple

# Bounds and distances are summed in different orders, so equal values may differ by rounding error.
_ROUNDING_MARGIN = 1 + 1e-9

# A sample of this size is enough to choose a split.
_SPLIT_SAMPLE_ROWS = 256


def build_kd_tree(
    points: np.ndarray, leaf_size: float, useful: np.ndarray
) -> tuple[Node, list[np.ndarray]]:
    """Split on the axis of greatest spread down to ``leaf_size``. Return the tree and each region's row indices.

    Only axes flagged in ``useful`` are split, because a query missing the split axis must search both subtrees.
    """
    regions = []
    return (
        _build_subtree(points, useful, np.arange(len(points)), leaf_size, regions),
        regions,
    )


def assign_regions(tree: Node, points: np.ndarray, use_blanks: bool) -> np.ndarray:
    """Return each point's region ID. If ``use_blanks`` is false, points missing the split axis go left."""
    region_ids = np.empty(len(points), dtype=np.int64)
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, rows = stack.pop()
        if not isinstance(node, tuple):
            region_ids[rows] = node
        elif len(rows):
            axis, threshold, left, right, missing = node
            is_right = points[rows, axis] > threshold
            is_missing = np.isnan(points[rows, axis]) & use_blanks
            stack += [
                (left, rows[~is_right & ~is_missing]),
                (right, rows[is_right]),
                (missing, rows[is_missing]),
            ]
    return region_ids


def find_regions_in_radius(
    tree: Node, points: np.ndarray, radius: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each region ID with the indices of points that may be within ``radius`` (mean squared difference) of it.

    ``radius`` is re-read at every node, so the caller can shrink it in place during iteration to prune more.
    """
    radius_scale = np.maximum((~np.isnan(points)).sum(axis=1), 1) * _ROUNDING_MARGIN
    stack = [(tree, {}, np.arange(len(points)), np.zeros(len(points)))]
    while stack:
        node, bbox, rows, lower_bound = stack.pop()
        in_radius = lower_bound <= radius[rows] * radius_scale[rows]
        rows = rows[in_radius]
        lower_bound = lower_bound[in_radius]
        if not len(rows):
            continue
        if not isinstance(node, tuple):
            yield node, rows
            continue
        axis, threshold, left, right, missing = node
        values = points[rows, axis]
        start, end = bbox.get(axis, (-np.inf, np.inf))
        parent_distance = _squared_distance_to_interval(values, start, end)
        if axis not in bbox:
            stack.append((missing, bbox, rows, lower_bound))
        for child, interval in ((left, (start, threshold)), (right, (threshold, end))):
            stack.append(
                (
                    child,
                    bbox | {axis: interval},
                    rows,
                    lower_bound
                    + (
                        _squared_distance_to_interval(values, *interval)
                        - parent_distance
                    ),
                )
            )


def estimate_regions_per_search(tree: Node, missing_axis: int) -> float:
    """Estimate how many regions a query point overlaps when it has no value on ``missing_axis``."""
    if not isinstance(tree, tuple):
        return 1.0
    axis, _, left, right, _ = tree
    n_regions = estimate_regions_per_search(
        left, missing_axis
    ) + estimate_regions_per_search(right, missing_axis)
    return n_regions if axis == missing_axis else n_regions / 2


def _build_subtree(
    points: np.ndarray,
    useful: np.ndarray,
    rows: np.ndarray,
    leaf_size: float,
    regions: list[np.ndarray],
) -> Node:
    """Build the subtree for ``rows``, appending each leaf's row indices to ``regions``.

    A recursive closure would create a reference cycle, keeping every block's points alive until a full GC.
    """
    split = None
    if len(rows) > leaf_size:
        sample_rows = rows[:: 1 + len(rows) // _SPLIT_SAMPLE_ROWS]
        split = _choose_split(
            np.where(useful, points[sample_rows], 0.0)
        ) or _choose_split(np.where(useful, points[rows], 0.0))
    if split is None:
        regions.append(rows)
        return len(regions) - 1
    axis, threshold = split
    values = points[rows, axis]
    child_masks = (values <= threshold, values > threshold, np.isnan(values))
    return (
        axis,
        threshold,
        *(
            _build_subtree(points, useful, rows[mask], leaf_size, regions)
            for mask in child_masks
        ),
    )


def _squared_distance_to_interval(
    values: np.ndarray, start: float, end: float
) -> np.ndarray:
    return np.fmax(np.maximum(start - values, values - end), 0.0) ** 2


def _choose_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the axis with the largest total absolute deviation and its median split, or None if no axis varies."""
    is_splittable = np.fmin.reduce(points) < np.fmax.reduce(points)
    if not is_splittable.any():
        return None
    means = np.nansum(points, axis=0) / np.maximum((~np.isnan(points)).sum(axis=0), 1)
    axis = int(
        np.argmax(
            np.where(is_splittable, np.nansum(np.abs(points - means), axis=0), -1.0)
        )
    )
    values = np.sort(points[~np.isnan(points[:, axis]), axis])
    max_split_idx = np.searchsorted(values, values[-1]) - 1
    return axis, float(values[min((len(values) - 1) // 2, max_split_idx)])
