"""Vector expressions over a ``point`` column, an array of ``n_dims`` doubles."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import double_literal

POINT_COL = "point"


def centroid(n_dims: int) -> Column:
    """Return an aggregate for the mean of the points, aliased to ``centre``."""
    return F.expr(
        f"array({', '.join(f'avg({POINT_COL}[{axis}])' for axis in range(n_dims))}) AS centre"
    )


def inertia(n_dims: int) -> Column:
    """Return an aggregate for the sum of squared distances to the centroid, aliased to ``inertia``."""
    return F.expr(
        f"count(*) * ({' + '.join(f'var_pop({POINT_COL}[{axis}])' for axis in range(n_dims))}) AS inertia"
    )


def squared_distance_to_centre(n_dims: int) -> Column:
    """Compute the squared Euclidean distance between each row's ``point`` and ``centre``."""
    differences = (f"({POINT_COL}[{axis}] - centre[{axis}])" for axis in range(n_dims))
    return F.expr(
        " + ".join(f"{difference} * {difference}" for difference in differences)
    )


def projection(direction: Sequence[float]) -> Column:
    """Compute the scalar projection of each row's ``point`` onto a unit vector."""
    return F.expr(
        " + ".join(
            f"{POINT_COL}[{axis}] * {double_literal(weight)}"
            for axis, weight in enumerate(direction)
        )
    )
