"""Row numbering, running aggregates and top-N selection.

A plain window sends a whole group to one task. ``number_rows`` and ``with_running_stats`` range-partition
the rows instead, compute within each partition, and combine the result with aggregates of the preceding ones.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.lookup import null_safe_join
from forecourt.runtime import checkpoint, small_table

Order = Sequence[Column | str]


def with_rank(
    df: DataFrame, order: Order, by: Sequence[str] = (), name: str = "place"
) -> DataFrame:
    """Number the rows of each ``by`` group from 1. Use only for small groups, such as one row per column."""
    return df.withColumn(
        name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long")
    )


def top_rows(df: DataFrame, order: Order, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` rows of each ``by`` group, with their rank in ``place``.

    Each task emits only its local top ``n`` rows per group, so groups can be of any size.
    """
    if not by:
        return with_rank(df.orderBy(*order).limit(n), order)
    return with_rank(df, order, by).where(F.col("place") <= n)


def number_rows(
    df: DataFrame, order: Order, name: str = "place", start: int = 1
) -> tuple[DataFrame, int]:
    """Number the rows of a table of any size, and return it with its row count. ``order`` must break every tie."""
    partitioned = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
    )
    start_rows = list(
        accumulate((size for _, _, size in partition_stats), initial=start)
    )
    offsets = small_table(
        df.sparkSession,
        [
            (part_id, start_row - min_id)
            for (part_id, min_id, _), start_row in zip(
                partition_stats, start_rows, strict=False
            )
        ],
        "_range int, _shift bigint",
    )
    numbered = partitioned.join(F.broadcast(offsets), "_range").withColumn(
        name, F.col("_slot") + F.col("_shift")
    )
    return numbered.drop("_range", "_slot", "_shift"), start_rows[-1] - start


def with_running_stats(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    rank_column: str = "place",
    minimums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add 1-based row numbers and running minimums to ``by`` groups of any size. ``order`` must break every tie.

    ``minimums`` maps each output column name to the source column of its running minimum.
    """
    minimums = minimums or {}
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    keys = [*by, "_range"]

    # Only a partition's first group can start in an earlier partition, so each has at most one carry-over row.
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        partitioned.groupBy(*keys)
        .agg(
            F.count("*").alias("_rows"),
            *(F.min(source).alias(name) for name, source in minimums.items()),
        )
        .select(
            *keys,
            F.sum("_rows").over(preceding_window).alias(rank_column),
            *(F.min(name).over(preceding_window).alias(name) for name in minimums),
        )
        .where(F.col(rank_column).isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_stats = {
        rank_column: F.coalesce(rank_column, F.lit(0))
        + F.row_number().over(running_window),
        **{
            name: F.least(name, F.min(source).over(running_window))
            for name, source in minimums.items()
        },
    }
    return (
        null_safe_join(partitioned, F.broadcast(carry_over), keys)
        .withColumns(running_stats)
        .drop("_range")
    )
