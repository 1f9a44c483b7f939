"""Pearson correlations using pairwise-complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from forecourt.functions.columns import double_array
from forecourt.functions.statistics import round_for_ranking, pearson
from forecourt.kernels.arrays import group_indices, rebatch_by_rows, to_matrix
from forecourt.kernels.comoments import pairwise_moments
from forecourt.operators.profile import COLUMN, VALUE, unpivot_numeric
from forecourt.operators.ranking import top_rows

BLOCK_ROWS = 100_000

_MOMENTS = (
    "n",
    "products",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "low_a",
    "low_b",
    "high_a",
    "high_b",
)


def correlations_with(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Return the correlation ``r`` of each ``feature`` with the target, and its sample size ``n_pairs``."""
    return (
        unpivot_numeric(df, columns, [target])
        .groupBy(F.col(COLUMN).alias("feature"))
        .agg(
            F.regr_count(VALUE, target).alias("n_pairs"),
            pearson(VALUE, target).alias("r"),
        )
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: str | None = None
) -> DataFrame:
    """Return ``n_pairs``, population ``covariance`` and ``r`` for each ``by`` group and ordered column pair.

    One aggregate per pair would require thousands of expressions. Instead, each task computes partial
    moments per pair with a few matrix products, and Spark merges them using the formula of
    Chan, Golub and LeVeque (1983). The input is scanned once and only the partial moments are shuffled.
    """
    group_keys = [by] if by else []
    pair_keys = [*group_keys, "a", "b"]
    pair_window = Window.partitionBy(*pair_keys)

    def mean_offset(side: str):
        mean = F.col(f"mean_{side}")
        return mean - F.try_divide(
            F.sum(F.col("n") * mean).over(pair_window), F.sum("n").over(pair_window)
        )

    merged = (
        _partial_moments(df, columns, group_keys)
        .withColumns({"shift_a": mean_offset("a"), "shift_b": mean_offset("b")})
        .groupBy(*pair_keys)
        .agg(
            F.expr("bigint(sum(n)) AS n_pairs"),
            F.expr("sum(products + n * shift_a * shift_b) AS products"),
            F.expr(
                "sqrt(sum(squares_a + n * shift_a * shift_a) * sum(squares_b + n * shift_b * shift_b)) AS spread"
            ),
            F.expr(
                "min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"
            ),
        )
    )
    symmetric = merged.selectExpr(
        "*",
        "inline(array_distinct(array(struct(a AS first, b AS second), struct(b AS first, a AS second))))",
    )
    column_names = F.lit(list(columns))
    return symmetric.select(
        *group_keys,
        column_names[F.expr("int(first)")].alias("column_a"),
        column_names[F.expr("int(second)")].alias("column_b"),
        "n_pairs",
        F.expr("try_divide(products, n_pairs) AS covariance"),
        F.expr(
            "IF(both_vary AND spread > 0, IF(a = b, 1D, greatest(-1D, least(1D, products / spread))), NULL) AS r"
        ),
    )


def top_correlates(df: DataFrame, columns: Sequence[str], n: int, by: str) -> DataFrame:
    """Per ``by`` group and ``column_name``: the ``n`` other columns that correlate with it most strongly."""
    pairs = (
        correlation_matrix(df, columns, by)
        .where("r IS NOT NULL AND column_a != column_b")
        .select(
            by,
            F.col("column_a").alias(COLUMN),
            F.col("column_b").alias("feature"),
            "n_pairs",
            "r",
        )
    )
    return top_rows(
        pairs, [round_for_ranking(F.abs("r")).desc(), "feature"], n, [by, COLUMN]
    )


def _partial_moments(
    df: DataFrame, columns: Sequence[str], group_keys: list[str]
) -> DataFrame:
    """Compute one row of partial moments per batch, group and column index pair ``a <= b``."""
    schema = StructType(
        [
            *(df.schema[name] for name in group_keys),
            *(StructField(name, LongType()) for name in ("a", "b")),
            *(StructField(name, DoubleType()) for name in _MOMENTS),
        ]
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_rows(batches, BLOCK_ROWS):
            matrix = to_matrix(batch["_point"])
            group_ids = np.zeros(batch.num_rows)
            if group_keys:
                group_ids = (
                    batch[group_keys[0]]
                    .combine_chunks()
                    .dictionary_encode(null_encoding="encode")
                    .indices.to_numpy()
                )
            for _, row_indices in group_indices(group_ids):
                moments = pairwise_moments(matrix[row_indices])
                keys = {
                    name: pa.repeat(batch[name][row_indices[0]], len(moments["a"]))
                    for name in group_keys
                }
                yield pa.record_batch(keys | moments).select(schema.names)

    return df.select(*group_keys, double_array(columns).alias("_point")).mapInArrow(
        aggregate_batches, schema
    )
