"""Null-safe row-level arithmetic that never raises, whether or not ANSI mode is enabled."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import quote_identifier

DOUBLE_BITS = 53


def clipped(column: str, lower: float, upper: float) -> Column:
    """Clip values to ``[lower, upper]``, preserving nulls."""
    value = F.col(column)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def is_out_of_bounds(
    column: str, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Return whether the value is strictly outside the bounds. A null value or bound is not a violation."""
    value = F.col(column)
    return is_true((value < lower) | (value > upper))


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def smoothed_ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / (denominator + 1)``, or null if undefined."""
    return F.expr(
        f"try_divide(double({quote_identifier(numerator)}), {quote_identifier(denominator)} + 1D)"
    )


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or 0 if undefined."""
    return F.expr(
        f"coalesce(try_divide(double({quote_identifier(numerator)}), {quote_identifier(denominator)}), 0D)"
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * (F.col(part) if isinstance(part, str) else part), total)


def round_to_bits(column: str, bits: int) -> Column:
    """Round a double to ``bits`` significant bits using Veltkamp splitting.

    Rounding is monotonic, so the result can be used as an ordered bucket key without knowing the
    data's range. Very large values are scaled down first to avoid overflow.
    """
    if bits >= DOUBLE_BITS:
        return F.col(column)

    def veltkamp_split(value: str) -> str:
        product = f"{value} * {2 ** (DOUBLE_BITS - bits) + 1}D"
        return f"({product} - ({product} - {value}))"

    value = quote_identifier(column)
    scale = f"{2**64}D"
    return F.expr(
        f"IF(abs({value}) < 1e280D, {veltkamp_split(value)}, {veltkamp_split(f'({value} / {scale})')} * {scale})"
    )
