"""Multi-column expressions.

Expressions are built as SQL strings, which takes one JVM call instead of several per column.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format ``value`` as a SQL double that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_array(columns: Iterable[str]) -> Column:
    """Combine the given columns into an array of doubles, preserving nulls."""
    return F.expr(
        f"array({', '.join(f'double({quote_identifier(name)})' for name in columns)})"
    )


def null_count(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return F.expr(
        " + ".join(f"bigint({quote_identifier(name)} IS NULL)" for name in columns)
        or "0L"
    )


def apply_sql_template(template: str, columns: Iterable[str]) -> list[Column]:
    """Apply a SQL ``template`` to each column, keeping its name. ``{0}`` is the column placeholder."""
    return [
        F.expr(f"{template.format(quote_identifier(name))} AS {quote_identifier(name)}")
        for name in columns
    ]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]
