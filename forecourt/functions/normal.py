"""The standard normal quantile function and plotting positions for normal Q-Q plots."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import quote_identifier

# Numerator and denominator coefficients of Wichura's algorithm AS 241 (1988), lowest power first.
_CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666080,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.18700749205790830,
        5394.1960214247511077,
        21213.794301586595867,
        39307.895800092710610,
        28729.085735721942674,
        5226.4952788528545610,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734,
        4.63033784615654529590,
        5.76949722146069140550,
        3.64784832476320460504,
        1.27045825245236838258,
        0.241780725177450611770,
        0.0227238449892691845833,
        7.74545014278341407640e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.67638483018380384940,
        0.689767334985100004550,
        0.148103976427480074590,
        0.0151986665636164571966,
        5.47593808499534494600e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.65790464350110377720,
        5.46378491116411436990,
        1.78482653991729133580,
        0.296560571828504891230,
        0.0265321895265761230930,
        1.24266094738807843860e-3,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.599832206555887937690,
        0.136929880922735805310,
        0.0148753612908506148525,
        7.86869131145613259100e-4,
        1.84631831751005468180e-5,
        1.42151175831644588870e-7,
        2.04426310338993978564e-15,
    ),
)


def _polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    constant, *higher_order = coefficients
    return (
        f"({constant!r}D + {x} * {_polynomial_sql(higher_order, x)})"
        if higher_order
        else f"{constant!r}D"
    )


def _rational_function_sql(coefficients: Sequence[Sequence[float]], x: str) -> str:
    return " / ".join(
        _polynomial_sql(polynomial, f"({x})") for polynomial in coefficients
    )


def tail_depth(probability_col: str) -> Column:
    """Compute ``sqrt(-ln(min(p, 1 - p)))``, the tail term required by ``normal_quantile``."""
    p = quote_identifier(probability_col)
    return F.expr(f"sqrt(-ln(least({p}, 1D - {p})))")


def normal_quantile(probability_col: str, tail_depth_col: str) -> Column:
    """Compute the standard normal quantile (inverse CDF), accurate to about 16 digits.

    ``tail_depth_col`` must hold the precomputed ``tail_depth(probability_col)``, so that the logarithm
    is evaluated once per row instead of once per coefficient.
    """
    q = f"({quote_identifier(probability_col)} - 0.5D)"
    r = quote_identifier(tail_depth_col)
    return F.expr(
        f"""CASE WHEN abs({q}) <= 0.425D THEN {q} * {_rational_function_sql(_CENTRAL_COEFFICIENTS, f"0.180625D - {q} * {q}")}
                 WHEN {r} <= 5D THEN signum({q}) * {_rational_function_sql(_TAIL_COEFFICIENTS, f"{r} - 1.6D")}
                 ELSE signum({q}) * {_rational_function_sql(_FAR_TAIL_COEFFICIENTS, f"{r} - 5D")} END"""
    )


def plotting_position(rank_col: str, n: int) -> Column:
    """Compute Filliben's (1975) plotting position for a 1-based rank among ``n`` sorted values."""
    i, p_max = F.col(rank_col), 0.5 ** (1 / max(n, 1))
    return (
        F.when(2 * i == n + 1, 0.5)
        .when(i == n, p_max)
        .when(i == 1, 1 - p_max)
        .otherwise((i - 0.3175) / (n + 0.365))
    )
