"""Parse and validate raw text exports, where each file has its own header and separator.

Exports arrive as a table with one row per line (``file_id``, ``line_no``, ``line``). Each line is
joined to its file's layout and parsed independently, so large files are distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from forecourt.functions.columns import apply_sql_template, quote_identifier
from forecourt.operators.lookup import Lookup

OK = "ok"
BAD_WIDTH = "bad_width"
BAD_VALUE = "bad_value"

# Stricter than a cast, which would also accept surrounding whitespace, "NaN" or "1d".
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_exports(lines: DataFrame, schema: StructType, id_column: str) -> DataFrame:
    """Return one row per record, with its ``status`` and its typed fields if valid or its raw ``line`` if not.

    The status is ``bad_width`` if the file has no header or the record's field count differs from the
    header's, and ``bad_value`` if the ID is missing or a field cannot be parsed as its type. Redelivered
    lines are deduplicated, and empty lines are skipped.
    """
    clean_lines = lines.withColumn(
        "text", F.expr(r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)")
    )
    clean_lines = clean_lines.where(F.col("text") != "")
    layouts = Lookup.of(
        _parse_layouts(clean_lines.where("line_no = 1"), schema), ["file_id"]
    )
    records = layouts.attach(
        clean_lines.where("line_no > 1").select("file_id", "line_no", "text").distinct()
    )
    return validate_and_cast_records(
        records.withColumn("fields", _split_fields("text")),
        schema,
        id_column,
        ["file_id", "line_no"],
    )


def validate_and_cast_records(
    records: DataFrame, schema: StructType, id_column: str, extra_columns: Sequence[str]
) -> DataFrame:
    """Validate and cast records, given their ``text`` and ``fields`` and their header's ``width`` and ``positions``."""
    raw_columns = {
        field.name: f"raw_{position}" for position, field in enumerate(schema)
    }
    raw_df = records.selectExpr(
        *extra_columns,
        "text",
        "size(fields) <=> width AS has_width",
        *(
            f"nullif(get(fields, positions[{i}]), '') AS {name}"
            for i, name in enumerate(raw_columns.values())
        ),
    )
    typed_df = raw_df.selectExpr(
        "*",
        *(
            f"{_cast_field_sql(raw_columns[field.name], field)} AS {quote_identifier(field.name)}"
            for field in schema
        ),
    )
    cast_failed = F.expr(
        " OR ".join(
            f"({raw_column} IS NOT NULL AND {quote_identifier(name)} IS NULL)"
            for name, raw_column in raw_columns.items()
        )
    )
    status = (
        F.when(~F.col("has_width"), BAD_WIDTH)
        .when(F.isnull(id_column) | cast_failed, BAD_VALUE)
        .otherwise(OK)
    )
    return typed_df.withColumn("status", status).select(
        *extra_columns,
        "status",
        *apply_sql_template(f"IF(status = '{OK}', {{0}}, NULL)", schema.names),
        F.when(F.col("status") != OK, F.col("text")).alias("line"),
    )


def _parse_layouts(headers: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's separator, field count and schema column positions (-1 for a missing column)."""
    parsed_headers = headers.withColumn(
        "is_spaced", F.col("text").contains(" ")
    ).withColumn("names", _split_fields("text"))
    positions = F.transform(
        F.lit(schema.names),
        lambda name: (F.array_position("names", name) - 1).cast("int"),
    )
    return parsed_headers.select(
        "file_id",
        "is_spaced",
        F.size("names").alias("width"),
        positions.alias("positions"),
    ).distinct()


def _split_fields(column: str) -> Column:
    return F.when(F.col("is_spaced"), F.split(column, " ")).otherwise(
        F.split(column, ",")
    )


def _cast_field_sql(raw_column: str, field: StructField) -> str:
    """Build a SQL expression that casts ``raw_column`` to the field's type, yielding null for invalid values."""
    if field.dataType == LongType():
        return f"IF({raw_column} RLIKE r'{_INTEGER_PATTERN}', try_cast({raw_column} AS BIGINT), NULL)"
    if field.dataType == DoubleType():
        cast_sql = f"try_cast({raw_column} AS DOUBLE)"
        return f"IF(abs({cast_sql}) < double('Infinity') AND {raw_column} RLIKE r'{_DECIMAL_PATTERN}', {cast_sql}, NULL)"
    if field.dataType == StringType():
        return raw_column
    raise TypeError(f"cannot read {field.name} as {field.dataType.simpleString()}")
