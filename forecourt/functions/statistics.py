"""Aggregates for the sample statistics that Spark lacks or defines differently.

A column is treated as constant when its minimum equals its maximum. Checking for zero variance is
unreliable because merging partial aggregates introduces floating-point error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import quote_identifier

TIE_DECIMALS = 9

# G1 and G2 of Joanes and Gill (1998), computed from the uncorrected g1 and g2 for sample size n.
_SKEWNESS_SQL = "{g1} * sqrt({n} * ({n} - 1)) / ({n} - 2)"
_KURTOSIS_SQL = "(({n} + 1) * {g2} + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3))"


def _guarded_statistic(formula: str, column: str, min_count: int) -> Column:
    """Apply ``formula`` to column ``{x}`` with ``{n}`` values. Return null below ``min_count``, or 0 if constant."""
    x = quote_identifier(column)
    return F.expr(f"""CASE WHEN count({x}) < {min_count} THEN NULL
                 WHEN min({x}) = max({x}) THEN 0D
                 ELSE {formula.format(x=x, n=f"double(count({x}))")} END""")


def sample_std(column: str) -> Column:
    """Compute the sample standard deviation."""
    return _guarded_statistic("stddev_samp({x})", column, 2)


def sample_variance(column: str) -> Column:
    """Compute the sample variance."""
    return _guarded_statistic("var_samp({x})", column, 2)


def population_std(column: str) -> Column:
    """Compute the population standard deviation."""
    return _guarded_statistic("stddev_pop({x})", column, 1)


def population_variance(column: str) -> Column:
    """Compute the population variance."""
    return _guarded_statistic("var_pop({x})", column, 1)


def sample_skewness(column: str) -> Column:
    """Compute the bias-corrected skewness."""
    return _guarded_statistic(
        _SKEWNESS_SQL.format(g1="skewness({x})", n="{n}"), column, 3
    )


def excess_kurtosis(column: str) -> Column:
    """Compute the bias-corrected excess kurtosis."""
    return _guarded_statistic(
        _KURTOSIS_SQL.format(g2="kurtosis({x})", n="{n}"), column, 4
    )


def central_moment_sums(column: str) -> dict[str, Column]:
    """Return aggregates ``m2``, ``m3`` and ``m4``: sums of the 2nd, 3rd and 4th powers of deviations from the mean."""
    n, variance = F.count(column), F.var_pop(column)
    standardized = {2: F.lit(1.0), 3: F.skewness(column), 4: F.kurtosis(column) + 3}
    return {
        f"m{k}": F.coalesce(n * moment * variance ** (k / 2), F.lit(0.0))
        for k, moment in standardized.items()
    }


def statistics_from_moments() -> dict[str, Column]:
    """Return summary statistics by name, derived from precomputed counts, min/max and ``central_moment_sums``."""
    n = "double(n_values)"
    formulas = {
        "std": (2, f"sqrt(m2 / ({n} - 1))"),
        "population_std": (1, f"sqrt(m2 / {n})"),
        "sample_variance": (2, f"m2 / ({n} - 1)"),
        "skew": (
            3,
            _SKEWNESS_SQL.format(g1=f"try_divide(sqrt({n}) * m3, pow(m2, 1.5D))", n=n),
        ),
        "excess_kurtosis": (
            4,
            _KURTOSIS_SQL.format(g2=f"(try_divide({n} * m4, m2 * m2) - 3)", n=n),
        ),
    }
    guard_template = (
        "CASE WHEN n_values < {} THEN NULL WHEN minimum = maximum THEN 0D ELSE {} END"
    )
    stats = {
        name: F.expr(guard_template.format(*formula))
        for name, formula in formulas.items()
    }
    return {"n_missing": F.expr("n_rows - n_values"), **stats}


def pearson(col_a: str, col_b: str) -> Column:
    """Compute Pearson's r over rows where both columns are non-null. Return null if either is constant there."""
    a = f"IF({quote_identifier(col_b)} IS NULL, NULL, double({quote_identifier(col_a)}))"
    b = f"IF({quote_identifier(col_a)} IS NULL, NULL, double({quote_identifier(col_b)}))"
    return F.expr(
        f"""CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) AND stddev_pop({a}) * stddev_pop({b}) > 0
                 THEN greatest(-1D, least(1D, covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})))) END"""
    )


def round_for_ranking(correlation: Column) -> Column:
    """Round a correlation so that floating-point noise does not affect ranking."""
    return F.round(correlation, TIE_DECIMALS)
