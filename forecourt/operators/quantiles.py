"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead builds a
coarse histogram to locate the bucket that contains each quantile position. Only those buckets are
refined, until each holds a single distinct value. This takes at most two table scans, shuffles only
counts, and is unaffected by skew in either the keys or the values.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.arithmetic import DOUBLE_BITS, round_to_bits
from forecourt.functions.columns import double_literal, alias_columns
from forecourt.operators.lookup import Lookup, estimate_size_bytes
from forecourt.runtime import checkpoint, checkpoint_and_measure

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Values are bucketed by rounding to a number of bits. These settings cap every window at about half a million
# rows: there are only 2**19 doubles with 8-bit precision, and each step splits a bucket into about 2**16 finer ones.
FIRST_BITS = 8
BITS_PER_STEP = 16
SORTABLE_ROWS = 500_000

SKETCH_ACCURACY = 5_000

# Each bucket to refine sets one bit in a bitmap of this size, which filters out most rows before the full-key join.
_BITMAP_SIZE = 2**13
_BITMAP_INDEX_SQL = f"(hash(_bucket) & {_BITMAP_SIZE - 1})"


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str],
    sortable_rows: int = SORTABLE_ROWS,
) -> DataFrame:
    """Compute a linearly interpolated quantile for each named probability, per ``by`` group with non-null values.

    A bucket is resolved to single values once it holds at most ``sortable_rows`` rows.
    """
    values = df.dropna(subset=column).select(
        *by, F.col(column).cast("double").alias("_value"), F.expr("1L AS _copies")
    )
    contains_quantile = _contains_quantile_position(probabilities.values())
    is_unresolved = F.expr("_low < _high")
    parent_keys = [*by, "_total", "_start"]

    bits = FIRST_BITS
    buckets = _count_buckets(values, by, bits).withColumn(
        "_total", F.sum("_rows").over(Window.partitionBy(*by))
    )
    buckets = buckets.where(contains_quantile)
    while bits < DOUBLE_BITS:
        buckets, metrics = checkpoint_and_measure(
            buckets,
            n_bytes=estimate_size_bytes(buckets),
            largest=F.max(F.when(is_unresolved, F.col("_rows"))),
            holes=F.collect_set(F.when(is_unresolved, F.expr(_BITMAP_INDEX_SQL))),
        )
        if metrics["largest"] is None:
            break
        unresolved_lookup = Lookup(
            buckets.where(is_unresolved), [*by, "_bucket"], metrics["n_bytes"]
        )
        prefiltered = values.withColumn("_bucket", round_to_bits("_value", bits)).where(
            _matches_bitmap(metrics["holes"])
        )
        candidates = unresolved_lookup.attach(prefiltered, "inner")
        candidates = candidates.where(
            "_value >= _low AND _value <= _high"
        ).withColumnRenamed("_before", "_start")

        if metrics["largest"] <= sortable_rows:
            bits = DOUBLE_BITS
        else:
            bits += BITS_PER_STEP
            candidates = checkpoint(
                candidates.groupBy(*parent_keys, "_value").agg(
                    F.expr("sum(_copies) AS _copies")
                )
            )
            values = candidates.select(values.columns)
        sub_buckets = _count_buckets(candidates, parent_keys, bits).withColumn(
            "_before", F.expr("_start + _before")
        )
        buckets = buckets.where(~is_unresolved).unionByName(
            sub_buckets.drop("_start").where(contains_quantile)
        )

    return buckets.groupBy(*by).agg(
        *alias_columns(
            {name: _interpolate_quantile(p) for name, p in probabilities.items()}
        )
    )


def approx_quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Return single-scan quantile aggregates with a relative rank error of at most ``1 / SKETCH_ACCURACY``."""
    quantiles = F.percentile_approx(
        column, list(probabilities.values()), SKETCH_ACCURACY
    )
    return [quantiles[i].alias(name) for i, name in enumerate(probabilities)]


def _count_buckets(values: DataFrame, by: Sequence[str], bits: int) -> DataFrame:
    """Build a histogram per group: each bucket's row count, value range and number of preceding rows (``_before``)."""
    counts = values.groupBy(*by, round_to_bits("_value", bits).alias("_bucket")).agg(
        F.expr("sum(_copies) AS _rows"),
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
    )
    running_window = (
        Window.partitionBy(*by)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.withColumn(
        "_before", F.sum("_rows").over(running_window) - F.col("_rows")
    )


def _matches_bitmap(set_bits: Iterable[int]) -> Column:
    """Test whether a row's ``_bucket`` hashes to one of ``set_bits``, which are packed into 32-bit words."""
    words = [0] * (_BITMAP_SIZE // 32)
    for bit in set_bits:
        words[bit // 32] |= 1 << bit % 32
    word_sql = f"array({', '.join(f'{word}L' for word in words)})[shiftright({_BITMAP_INDEX_SQL}, 5)]"
    return F.expr(f"bit_get({word_sql}, {_BITMAP_INDEX_SQL} & 31) = 1")


def _position_sql(probability: float) -> str:
    return f"((_total - 1) * {double_literal(probability)})"


def _contains_quantile_position(probabilities: Iterable[float]) -> Column:
    positions = map(_position_sql, probabilities)
    return F.expr(
        " OR ".join(
            f"(_before <= ceil({pos}) AND floor({pos}) < _before + _rows)"
            for pos in positions
        )
    )


def _interpolate_quantile(probability: float) -> Column:
    """Interpolate between the last single-valued buckets starting at or before the position's floor and ceiling."""
    pos = _position_sql(probability)
    lower, upper = (
        f"max(IF(_before <= {rounding}({pos}), _low, NULL))"
        for rounding in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * max({pos} - floor({pos}))")
