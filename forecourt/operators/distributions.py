"""Statistics for histograms, box plots and normal probability plots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns
from forecourt.functions.normal import normal_quantile, plotting_position, tail_depth
from forecourt.operators.lookup import Lookup, null_safe_join, with_group_aggregates
from forecourt.operators.outliers import with_fences
from forecourt.operators.profile import COLUMN, VALUE, unpivot_numeric
from forecourt.operators.quantiles import QUARTILES, exact_quantiles
from forecourt.operators.ranking import number_rows


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute an equal-width histogram per column with the given number of bins, including empty bins.

    The bins span the column's range, or a unit interval centred on its value if it is constant. A value on an
    interior edge belongs to the upper bin.
    """
    long_df = unpivot_numeric(df, list(bins)).dropna()
    padding = F.when(F.min(VALUE) == F.max(VALUE), 0.5).otherwise(0.0)
    n_bins = F.map_from_arrays(F.lit(list(bins)), F.lit(list(bins.values())))[
        F.col(COLUMN)
    ].cast("long")
    ranges = long_df.groupBy(COLUMN).agg(
        *alias_columns({"low": F.min(VALUE) - padding, "high": F.max(VALUE) + padding})
    )
    range_lookup = Lookup.of(ranges.withColumn("bins", n_bins), [COLUMN])

    bin_no = F.expr(
        f"least(floor(try_divide(bins * ({VALUE} - low), high - low)), bins - 1) AS bin_no"
    )
    counts = (
        range_lookup.attach(long_df)
        .groupBy(COLUMN, bin_no)
        .agg(F.count("*").alias("n_values"))
    )
    all_bins = range_lookup.table.withColumn(
        "bin_no", F.expr("explode(sequence(0, bins - 1))")
    )
    return all_bins.join(counts, [COLUMN, "bin_no"], "left").selectExpr(
        COLUMN,
        "bin_no",
        "low + bin_no * (high - low) / bins AS lower_edge",
        "low + (bin_no + 1) * (high - low) / bins AS upper_edge",
        "coalesce(n_values, 0) AS n_values",
    )


def keep_largest_groups(df: DataFrame, key: str, n: int) -> DataFrame:
    """Filter to the ``n`` most frequent non-null values of ``key``, breaking ties by ascending key."""
    top_groups = (
        df.dropna(subset=key)
        .groupBy(key)
        .count()
        .orderBy(F.desc("count"), key)
        .limit(n)
    )
    return Lookup.of(top_groups.select(key), [key]).attach(df, "left_semi")


def box_statistics(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (the min and max within the fences) and outlier counts per group."""
    fence_lookup = Lookup.of(
        with_fences(exact_quantiles(df, column, QUARTILES, by)), by
    )
    value = F.col(column)
    lower = F.col("lower_fence")
    upper = F.col("upper_fence")
    inlier_value = F.when(value.between(lower, upper), value)
    aggregates = {
        "n_rows": F.count("*"),
        "n_values": F.count(value),
        "whisker_low": F.min(inlier_value),
        "whisker_high": F.max(inlier_value),
        "n_below": F.count_if(value < lower),
        "n_above": F.count_if(value > upper),
    }
    return null_safe_join(
        fence_lookup.attach(df).groupBy(*by).agg(*alias_columns(aggregates)),
        fence_lookup.table,
        by,
    )


def normal_probability_plot(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Return each non-null value with its ascending rank (``place``) and theoretical normal quantile.

    ``slope`` and ``intercept`` give the least-squares line through the points. ``id_column`` is only a
    tie-breaker, so that a heavily repeated value is distributed across many tasks.
    """
    ranked, n_rows = number_rows(
        df.select(column, id_column).dropna(subset=column), [column, id_column]
    )
    points = (
        ranked.select(
            "place", column, plotting_position("place", n_rows).alias("probability")
        )
        .withColumn("_depth", tail_depth("probability"))
        .withColumn("normal_quantile", normal_quantile("probability", "_depth"))
        .drop("_depth")
    )
    return with_group_aggregates(
        points,
        slope=F.regr_slope(column, "normal_quantile"),
        intercept=F.regr_intercept(column, "normal_quantile"),
    )
