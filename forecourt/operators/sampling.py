"""Deterministic samples and splits. The same ids and seed select the same rows, regardless of partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.draws import DEFAULT_SEED, random_uniform, random_key
from forecourt.functions.points import POINT_COL
from forecourt.operators.lookup import Lookup
from forecourt.operators.ranking import Order, number_rows

HOLDOUT_SHARE = 0.2
FOLD = "fold"

# Each scan of the threshold search resolves this many more bits of the random keys, yielding 4,096 counts.
_BITS_PER_SCAN = 12


def sample_rows(
    df: DataFrame,
    size: int,
    id_column: str,
    seed: int = DEFAULT_SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    The rows with the smallest random keys are selected. Keys over ten standard deviations above the expected
    threshold are filtered out in the scan, so the final sort sees about ``size`` rows regardless of task count.
    Pass ``n_rows`` if the row count is already known.
    """
    n_rows = df.count() if n_rows is None else n_rows
    n_candidates = size + 10 * math.sqrt(size) + 100
    return (
        df.where(
            random_uniform(id_column, "sample", seed) < n_candidates / max(n_rows, 1)
        )
        .orderBy(random_key(id_column, "sample", seed))
        .limit(size)
    )


def weighted_sample(
    points: DataFrame,
    size: int,
    id_column: str,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample about ``size`` rows per ``by`` group, adding the inverse sampling probability as ``weight``.

    Rare outliers contribute heavily to distances, and a uniform sample would miss them. Half of the sample
    is therefore drawn in proportion to the squared distance of a row's ``point`` from its group's mean
    (Bachem, Lucic and Krause 2018). Groups of at most ``size`` rows are kept in full.
    """
    # All points have the same dimension, which gives the lookup a join key even when ``by`` is empty.
    keys = [*by, "_width"]
    keyed_points = points.withColumn("_width", F.size(POINT_COL))
    group_stats = (
        keyed_points.select(*keys, F.posexplode(POINT_COL))
        .groupBy(*keys, "pos")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(col) AS mean"),
            F.expr("var_pop(col) AS variance"),
        )
        .groupBy(*keys)
        .agg(
            F.expr("max(n) AS _rows"),
            F.expr("sort_array(collect_list(struct(pos, mean))).mean AS _centre"),
            F.expr("sum(variance) AS _variance"),
        )
    )
    squared_distance = f"aggregate(zip_with({POINT_COL}, _centre, (x, y) -> (x - y) * (x - y)), 0D, (x, y) -> x + y)"
    distance_ratio = f"coalesce(try_divide({squared_distance}, _variance), 1D)"
    probability = F.expr(
        f"IF(_rows <= {size}, 1D, least(1D, {size} / _rows * (1 + {distance_ratio}) / 2))"
    )
    return (
        Lookup.of(group_stats, keys)
        .attach(keyed_points)
        .where(random_uniform(id_column, "weighted sample", seed) < probability)
        .select(*points.columns, (1 / probability).alias("weight"))
    )


def every_nth(df: DataFrame, step: int, order: Order) -> DataFrame:
    """Return the rows at positions 0, ``step``, ``2 * step`` and so on, with that position as ``row_no``."""
    numbered, _ = number_rows(df, order, "row_no", start=0)
    return numbered.where(F.col("row_no") % step == 0)


def in_holdout(
    id_column: str, fraction: float = HOLDOUT_SHARE, seed: int = DEFAULT_SEED
) -> Column:
    """Flag about ``fraction`` of the rows as holdout. Needs no scan, and assignments are stable as the table grows."""
    return random_uniform(id_column, "holdout", seed) < fraction


def random_fold(id_column: str, n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign each row a 0-based ``fold``. Folds are similar in size, and assignments are stable as the table grows."""
    return F.floor(random_uniform(id_column, FOLD, seed) * n_folds).alias(FOLD)


def with_exact_holdout(
    df: DataFrame,
    id_column: str,
    fraction: float = HOLDOUT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_validation``, true for exactly ``fraction`` of the rows (rounded up), without shuffling the rows."""
    key = random_key(id_column, "holdout", seed)
    threshold = _find_key_threshold(
        df.select(key.alias("key")), Fraction(str(fraction))
    )
    return df.withColumn(
        "is_validation", F.lit(False) if threshold is None else key <= threshold
    )


def _find_key_threshold(keys: DataFrame, fraction: Fraction) -> int | None:
    """Use radix selection to find a threshold with exactly ``fraction`` of the distinct keys at or below it."""
    shift, n_remaining = 64, None
    while True:
        shift = max(shift - _BITS_PER_SCAN, 0)
        prefix_counts = sorted(
            keys.groupBy(F.shiftright("key", shift)).count().collect()
        )
        if n_remaining is None:
            n_remaining = math.ceil(fraction * sum(count for _, count in prefix_counts))
        if not n_remaining:
            return None
        for prefix, count in prefix_counts:
            if count == n_remaining or (count > n_remaining and shift == 0):
                return ((prefix + 1) << shift) - 1
            if count > n_remaining:
                keys = keys.where(F.shiftright("key", shift) == prefix)
                break
            n_remaining -= count
