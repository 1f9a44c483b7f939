"""Read and write delimited text files with a header line."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from forecourt.operators.schema import nan_to_null, text_columns

# Multiline CSV files are not splittable, so cap the number of rows per file.
ROWS_PER_FILE = 500_000

# RFC 4180 quoting that preserves whitespace, carriage returns and NUL characters inside fields.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files that round-trip through ``read_csv``. Empty strings are written as null."""
    normalized = df.withColumns(
        {name: F.nullif(name, F.lit("")) for name in text_columns(df)}
    )
    normalized.write.options(
        **_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, failing if a header or field does not match ``schema``."""
    return spark.read.options(
        **_LOSSLESS_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(path, schema)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    separator: str | None = None,
) -> DataFrame:
    """Read well-formed files with a common header. Use ``sources.exports`` for malformed or mixed-layout files.

    The separator defaults to a space if the header contains one, otherwise a comma. Column names are
    converted to snake case and matched to ``schema``, and unmatched columns are dropped. Without a schema,
    types are inferred at the cost of an extra pass.
    """
    if separator is None:
        header = spark.read.text(path).first()
        separator = " " if header and " " in header.value else ","
    reader = spark.read.options(
        header=True, sep=separator, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    file_schema = reader.csv(path, inferSchema=schema is None).schema
    names = [_to_snake_case(name) for name in file_schema.names]
    declared_types = {field.name: field.dataType for field in schema or ()}
    fields = [
        StructField(f.name, declared_types.get(name, f.dataType))
        for f, name in zip(file_schema, names, strict=True)
    ]
    df = nan_to_null(reader.csv(path, StructType(fields)).toDF(*names))
    return df.select(*(name for name in declared_types or names if name in names))


def _to_snake_case(name: str) -> str:
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
