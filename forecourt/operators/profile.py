"""Per-column and per-table summaries.

Most of them first turn the table into cells, one row per column and value. A single grouped
aggregation then serves any number of columns, and the plan stays small however wide the table is.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import statistics
from forecourt.functions.arithmetic import percent
from forecourt.functions.columns import apply_sql_template, alias_columns, null_count
from forecourt.operators.datasets import union_all
from forecourt.operators.lookup import null_safe_join, with_group_aggregates
from forecourt.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    approx_quantiles,
    exact_quantiles,
)
from forecourt.operators.ranking import with_running_stats
from forecourt.operators.schema import numeric_columns, text_columns
from forecourt.runtime import checkpoint_and_measure, small_table

COLUMN = "column_name"
VALUE = "value"

HIGH_CARDINALITY = 50
MEDIUM_CARDINALITY = 10

# A sketch of 2**14 registers estimates a distinct count with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row per row and numeric column: the ``keep`` columns, ``column_name`` and a double ``value``."""
    return df.unpivot(list(keep), list(columns), COLUMN, VALUE).withColumn(
        VALUE, F.expr(f"double({VALUE})")
    )


def moments(cells: DataFrame, by: Sequence[str], **extra: Column) -> DataFrame:
    """Counts, range and moments of each group of cells. Figures that go unused are never computed."""
    figures = {
        "n_rows": F.count("*"),
        "n_missing": F.count("*") - F.count(VALUE),
        "n_values": F.count(VALUE),
        "mean": F.avg(VALUE),
        "std": statistics.sample_std(VALUE),
        "population_std": statistics.population_std(VALUE),
        "sample_variance": statistics.sample_variance(VALUE),
        "minimum": F.min(VALUE),
        "maximum": F.max(VALUE),
        "skew": statistics.sample_skewness(VALUE),
        "excess_kurtosis": statistics.excess_kurtosis(VALUE),
    }
    return cells.groupBy(*by).agg(*alias_columns(figures | extra))


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **extra: Column
) -> DataFrame:
    """The ``moments`` and exact quartiles of each column, per ``by`` group."""
    cells = unpivot_numeric(df, columns, by)
    keys = [*by, COLUMN]
    return null_safe_join(
        moments(cells, keys, **extra),
        exact_quantiles(cells, VALUE, QUARTILES, keys),
        keys,
    )


def percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per ``by`` group, column that has values and ``pct``, with its exact ``quantile_value``."""
    keys = [*by, COLUMN]
    wanted = {str(pct): pct / 100 for pct in percents}
    wide = exact_quantiles(unpivot_numeric(df, columns, by), VALUE, wanted, keys)
    return wide.unpivot(keys, list(wanted), "pct", "quantile_value").withColumn(
        "pct", F.col("pct").cast("long")
    )


def approx_profile(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Exact counts and ranges with sketched distinct counts and quantiles, in a single scan."""
    fingerprint = F.when(F.isnotnull(VALUE), F.xxhash64(F.col(VALUE) + 0.0))
    figures = {
        "n_values": F.count(VALUE),
        "minimum": F.min(VALUE),
        "maximum": F.max(VALUE),
        "approx_distinct": F.hll_sketch_estimate(
            F.hll_sketch_agg(fingerprint, DISTINCT_SKETCH_BITS)
        ),
    }
    return (
        unpivot_numeric(df, columns)
        .groupBy(COLUMN)
        .agg(*alias_columns(figures), *approx_quantiles(VALUE, probabilities))
    )


def group_summary(
    df: DataFrame, by: Sequence[str], column: str, **extra: Column
) -> DataFrame:
    """Per group: ``n_rows``, ``n_values``, and ``<column>_mean``, ``_median``, ``_std``, ``_min`` and ``_max``."""
    figures = {
        "n_rows": F.count("*"),
        "n_values": F.count(column),
        f"{column}_mean": F.avg(column),
        f"{column}_std": statistics.sample_std(column),
        f"{column}_min": F.min(column),
        f"{column}_max": F.max(column),
    }
    medians = exact_quantiles(df, column, MEDIAN, by).withColumnRenamed(
        "median", f"{column}_median"
    )
    return null_safe_join(
        df.groupBy(*by).agg(*alias_columns(figures | extra)), medians, by
    )


def with_percentages(groups: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``pct``: each group's ``n_rows`` as a percentage of all groups that agree in ``within``."""
    totalled = with_group_aggregates(groups, within, _all_rows=F.sum("n_rows"))
    return totalled.withColumn("pct", percent("n_rows", "_all_rows")).drop("_all_rows")


def count_null_cells(columns: Sequence[str]) -> Column:
    """An aggregate for the number of null cells in the given columns."""
    return F.coalesce(F.sum(null_count(columns)), F.lit(0))


def table_profile(df: DataFrame, **extra: Column) -> DataFrame:
    """One row with the table's shape, its kinds of columns and its missing cells."""
    figures = {
        "n_rows": F.count("*"),
        "n_columns": F.lit(len(df.columns)).cast("long"),
        "n_numeric": F.lit(len(numeric_columns(df))).cast("long"),
        "n_text": F.lit(len(text_columns(df))).cast("long"),
        "n_missing_cells": count_null_cells(df.columns),
    }
    return df.agg(*alias_columns(figures | extra))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column of any type: ``n_missing`` and its percentage ``pct`` of the rows."""
    counts = df.agg(
        F.count("*").alias("_rows"),
        *apply_sql_template("count(*) - count({0})", df.columns),
    )
    per_column = counts.unpivot("_rows", df.columns, COLUMN, "n_missing")
    return per_column.select(
        COLUMN, "n_missing", percent("n_missing", "_rows").alias("pct")
    )


def duplicate_counts(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """One row that tells how many rows repeat another, and how often the most repeated row occurs.

    If no value of ``id_column`` repeats then no row does, and the other columns need not be shuffled.
    """
    if id_column:
        by_id, found = checkpoint_and_measure(
            duplicate_counts(df.select(id_column)), repeats=F.sum("n_duplicates")
        )
        if not found["repeats"]:
            return by_id
    copies = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return copies.selectExpr(
        "coalesce(sum(_copies), 0) AS n_rows",
        "count(*) AS n_distinct",
        "coalesce(sum(_copies - 1), 0) AS n_duplicates",
        "coalesce(max(_copies), 0) AS largest_group",
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``n_rows`` per column and non-null value, which is in ``number_value`` or ``text_value``."""
    texts = text_columns(df.select(*columns))
    numbers = [name for name in columns if name not in texts]
    kinds = []
    if numbers:
        cells = unpivot_numeric(df, numbers).dropna()
        kinds.append(
            cells.selectExpr(
                COLUMN, f"{VALUE} AS number_value", "string(NULL) AS text_value"
            )
        )
    if texts:
        cells = df.unpivot([], texts, COLUMN, VALUE).dropna()
        kinds.append(
            cells.selectExpr(
                COLUMN, "double(NULL) AS number_value", f"{VALUE} AS text_value"
            )
        )
    return (
        union_all(kinds)
        .groupBy(COLUMN, "number_value", "text_value")
        .agg(F.count("*").alias("n_rows"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The ``value_frequencies`` with each value's share of its column and its place, most frequent first."""
    shares = with_percentages(value_frequencies(df, columns), [COLUMN])
    return with_running_stats(
        shares, [COLUMN], [F.desc("n_rows"), "number_value", "text_value"]
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The exact number ``n_distinct`` of non-null values of each column."""
    rows = small_table(
        df.sparkSession,
        [(name, None) for name in columns],
        f"{COLUMN} string, n_rows bigint",
    )
    if columns:
        rows = rows.unionByName(value_frequencies(df, columns).select(COLUMN, "n_rows"))
    return rows.groupBy(COLUMN).agg(F.count("n_rows").alias("n_distinct"))


def cardinality_grade(n_distinct: str) -> Column:
    """'high', 'medium' or 'low' for a distinct count."""
    count = F.col(n_distinct)
    return (
        F.when(count > HIGH_CARDINALITY, "high")
        .when(count > MEDIUM_CARDINALITY, "medium")
        .otherwise("low")
    )
