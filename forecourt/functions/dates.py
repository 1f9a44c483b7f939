"""Date part extraction for yyyymmdd integers.

These values are often invalid dates (month 00, 31 February), so digits are extracted by position instead of parsed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import quote_identifier


def _extract_digits(date: str, start: int, length: int) -> Column:
    """Extract ``length`` digits from 1-based position ``start``. Eight-digit values avoid the string cast."""
    date_col = quote_identifier(date)
    return F.expr(
        f"""CASE WHEN {date_col} >= 10000000 AND {date_col} <= 99999999
                 THEN ({date_col} DIV {10 ** (9 - start - length)}) % {10**length}
                 ELSE try_cast(substring(string({date_col}), {start}, {length}) AS BIGINT) END"""
    )


def year_of(date: str) -> Column:
    """Extract the year (digits 1 to 4)."""
    return _extract_digits(date, 1, 4)


def extract_year_month(date: str) -> Column:
    """Extract the year and month as yyyymm (digits 1 to 6)."""
    return _extract_digits(date, 1, 6)


def month_of(date: str) -> Column:
    """Extract the month (digits 5 and 6)."""
    return _extract_digits(date, 5, 2)


def day_of(date: str) -> Column:
    """Extract the day of the month (digits 7 and 8)."""
    return _extract_digits(date, 7, 2)


def month_to_quarter(month: str) -> Column:
    """Convert a month number to its quarter. Month 0 (unknown) maps to quarter 0."""
    return F.expr(f"floor(({quote_identifier(month)} - 1) / 3D) + 1")


def calendar_years_between(start: str, end: str) -> Column:
    """Return the number of calendar years from ``start`` to ``end``, ignoring months and days."""
    return year_of(end) - year_of(start)


def calendar_months_between(start: str, end: str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring days."""
    return 12 * calendar_years_between(start, end) + month_of(end) - month_of(start)
