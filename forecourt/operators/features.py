"""Row-level feature transforms. Each operator adds a single projection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arithmetic import clipped, safe_ratio, smoothed_ratio
from forecourt.functions.columns import quote_identifier
from forecourt.functions.dates import (
    calendar_months_between,
    calendar_years_between,
    day_of,
    month_of,
    month_to_quarter,
    year_of,
)

ColumnPairs = Mapping[str, tuple[str, str]]


def with_date_parts(df: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    """Add ``<prefix>_year``, ``<prefix>_month`` and ``<prefix>_day`` for each yyyymmdd column."""
    extractors = {"year": year_of, "month": month_of, "day": day_of}
    return df.withColumns(
        {
            f"{prefix}_{part}": extract(date)
            for date, prefix in prefixes.items()
            for part, extract in extractors.items()
        }
    )


def with_age(df: DataFrame, start: str, end: str, name: str) -> DataFrame:
    """Add the calendar years between two yyyymmdd columns as ``name``, and the months as ``<name>_month``."""
    return df.withColumns(
        {
            name: calendar_years_between(start, end),
            f"{name}_month": calendar_months_between(start, end),
        }
    )


def with_season_flags(df: DataFrame, month: str) -> DataFrame:
    """Add 0/1 flags for the first and last quarters of the year."""
    month_col = F.col(month)
    return df.withColumns(
        {
            "is_year_start": (month_col <= 3).cast("long"),
            "is_year_end": (month_col >= 10).cast("long"),
        }
    )


def with_quarters(df: DataFrame, months: Mapping[str, str]) -> DataFrame:
    """Add quarter columns. ``months`` maps each output column to its source month column."""
    return df.withColumns(
        {name: month_to_quarter(month) for name, month in months.items()}
    )


def with_smoothed_ratios(df: DataFrame, ratios: ColumnPairs) -> DataFrame:
    """Add or replace ratio columns, adding 1 to each denominator to handle zeros."""
    return df.withColumns(
        {name: smoothed_ratio(*operands) for name, operands in ratios.items()}
    )


def with_safe_ratios(df: DataFrame, ratios: ColumnPairs) -> DataFrame:
    """Add or replace ratio columns, defaulting to 0 where the ratio is undefined."""
    return df.withColumns(
        {name: safe_ratio(*operands) for name, operands in ratios.items()}
    )


def with_products(df: DataFrame, products: ColumnPairs) -> DataFrame:
    """Add squared and interaction terms, computed as doubles to avoid integer overflow."""
    return df.withColumns(
        {
            name: F.expr(f"double({quote_identifier(a)}) * {quote_identifier(b)}")
            for name, (a, b) in products.items()
        }
    )


def clip(df: DataFrame, column: str, lower: float, upper: float) -> DataFrame:
    """Clip a column to ``[lower, upper]`` without dropping rows."""
    return df.withColumn(column, clipped(column, lower, upper))
