"""Compare a table's statistics, rows and schema before and after a transformation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arithmetic import percent
from forecourt.functions.columns import double_array, alias_columns
from forecourt.functions.statistics import pearson
from forecourt.operators.datasets import stack
from forecourt.operators.profile import (
    COLUMN,
    VALUE,
    describe,
    missing_counts,
    unpivot_numeric,
)
from forecourt.runtime import small_table

# Maps each comparable statistic to its column in the output of ``describe``.
STATISTICS = {
    "count": "n_values",
    "mean": "mean",
    "std": "std",
    "min": "minimum",
    "q1": "q1",
    "median": "median",
    "q3": "q3",
    "max": "maximum",
}

_VERSION = "version"


def compare_statistics(
    before_df: DataFrame,
    after_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the old value, new value and change for each ``by`` group, column and ``statistic``."""
    versions_df = _versions(before_df, after_df, [*by, *columns])
    return _diff_versions(
        describe(versions_df, columns, [_VERSION, *by]), [*by, COLUMN], STATISTICS
    )


def compare_correlations(
    before_df: DataFrame,
    after_df: DataFrame,
    columns: Sequence[str],
    target: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare Pearson correlations with ``target``, reported as ``r_<target>`` in the ``compare_statistics`` format."""
    unpivoted_df = unpivot_numeric(
        _versions(before_df, after_df, [*by, target, *columns]),
        columns,
        [_VERSION, *by, target],
    )
    correlations_df = unpivoted_df.groupBy(_VERSION, *by, COLUMN).agg(
        pearson(VALUE, target).alias("r")
    )
    return _diff_versions(correlations_df, [*by, COLUMN], {f"r_{target}": "r"})


def compare_means(
    before_df: DataFrame, after_df: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return each column's old and new mean over the ``n_rows`` ids present in both tables."""
    old_df, new_df = (
        df.select(id_column, double_array(columns).alias(side))
        for side, df in (("old", before_df), ("new", after_df))
    )
    mean_exprs = [
        F.struct(
            F.lit(name).alias(COLUMN),
            F.expr("count(*) AS n_rows"),
            F.expr(f"avg(old[{idx}]) AS old_mean"),
            F.expr(f"avg(new[{idx}]) AS new_mean"),
        )
        for idx, name in enumerate(columns)
    ]
    means_df = (
        old_df.join(new_df, id_column)
        .agg(F.array(*mean_exprs).alias("means"))
        .select(F.inline("means"))
    )
    return means_df.withColumn(
        "pct_change", percent(F.expr("new_mean - old_mean"), "old_mean")
    )


def compare_cells(
    a: DataFrame,
    b: DataFrame,
    columns: Sequence[str],
    id_column: str,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Count missing and mismatched values per column, over the ``n_rows`` ids present in both tables.

    Two values mismatch if exactly one is null or they differ by more than ``tolerance``.
    """
    left_df, right_df = (
        df.select(id_column, double_array(columns).alias(side))
        for side, df in (("a", a), ("b", b))
    )
    pairs_df = left_df.join(right_df, id_column).select(
        F.inline(F.arrays_zip(F.lit(list(columns)).alias(COLUMN), "a", "b"))
    )
    abs_diff = F.abs(F.col("a") - F.col("b"))
    agg_exprs = {
        "n_rows": F.count("*"),
        "a_missing": F.count_if(F.isnull("a")),
        "b_missing": F.count_if(F.isnull("b")),
        "n_different": F.count_if(
            (F.isnull("a") != F.isnull("b")) | (abs_diff > tolerance)
        ),
        "max_difference": F.max(F.when(abs_diff > tolerance, abs_diff).otherwise(0.0)),
    }
    columns_df = small_table(a.sparkSession, zip(columns), f"{COLUMN} string")
    return columns_df.join(
        pairs_df.groupBy(COLUMN).agg(*alias_columns(agg_exprs)), COLUMN, "left"
    ).fillna(0)


def compare_columns(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Report each column's presence, data type and missing value count in the old and new tables."""
    old_types = dict(old_df.dtypes)
    new_types = dict(new_df.dtypes)
    types_df = small_table(
        old_df.sparkSession,
        [
            (name, old_types.get(name), new_types.get(name))
            for name in old_types | new_types
        ],
        f"{COLUMN} string, old_type string, new_type string",
    )
    missing_counts_df = (
        stack({"old": missing_counts(old_df), "new": missing_counts(new_df)}, _VERSION)
        .groupBy(COLUMN)
        .agg(
            _value_for_version("old", "n_missing").alias("old_missing"),
            _value_for_version("new", "n_missing").alias("new_missing"),
        )
    )
    presence = (
        F.when(F.isnull("new_type"), "old_only")
        .when(F.isnull("old_type"), "new_only")
        .otherwise("both")
    )
    return missing_counts_df.join(types_df, COLUMN).select(
        COLUMN,
        presence.alias("presence"),
        "old_type",
        "new_type",
        "old_missing",
        "new_missing",
    )


def _versions(
    before_df: DataFrame, after_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return stack(
        {"old": before_df.select(*columns), "new": after_df.select(*columns)}, _VERSION
    )


def _value_for_version(version: str, column: str) -> Column:
    return F.max(F.when(F.col(_VERSION) == version, F.col(column)))


def _diff_versions(
    summary_df: DataFrame, keys: Sequence[str], statistics: Mapping[str, str]
) -> DataFrame:
    stat_columns = {
        name: F.col(source).cast("double") for name, source in statistics.items()
    }
    return (
        summary_df.select(_VERSION, *keys, *alias_columns(stat_columns))
        .unpivot([_VERSION, *keys], list(statistics), "statistic", VALUE)
        .groupBy(*keys, "statistic")
        .agg(
            _value_for_version("old", VALUE).alias("old_value"),
            _value_for_version("new", VALUE).alias("new_value"),
        )
        .withColumn("delta", F.expr("new_value - old_value"))
        .withColumn(
            "pct_change",
            F.when(
                F.isnotnull("delta"),
                F.coalesce(percent("delta", "old_value"), F.lit(0.0)),
            ),
        )
    )
