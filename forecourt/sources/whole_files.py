"""Parse and validate delimited files, each with its own header and separator.

Files come from table rows or from a directory. Files in a directory are read in splits, so they can be of any
size. In both cases, each file's layout is resolved once and line parsing is distributed across tasks.

Empty lines and a byte-order mark are skipped, and the first line is the header. The separator is a space if the
header contains one, otherwise a comma. Column matching ignores case and underscores. Unknown and duplicate columns
are ignored, and missing columns are null. Files whose dataset has no schema are skipped.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.datasets import DATASET
from forecourt.operators.lookup import Lookup
from forecourt.runtime import as_parquet
from forecourt.sources.exports import validate_and_cast_records

_BYTE_ORDER_MARK = "\ufeff"

# Matches a field and its trailing separator. Quoted fields may contain anything, with quotes escaped by doubling.
_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^{0}]*+){0}'

_LAYOUT_COLUMNS = ("header_no", "is_spaced", "width", "positions")
_SPLIT_KEYS = ["file_id", "split_start"]


def parse_files(
    files: DataFrame, schemas: Mapping[str, StructType], id_column: str
) -> DataFrame:
    """Parse a table of ``file_id``, ``dataset`` and ``content`` into one row per record via ``validate_and_cast_records``."""
    text = F.regexp_replace("content", rf"\A{_BYTE_ORDER_MARK}", "")
    file_lines = files.where(F.col(DATASET).isin(*schemas)).select(
        "file_id", DATASET, F.split(text, "\r?\n").alias("lines")
    )
    header_no = F.array_position(
        F.transform("lines", lambda line: line != ""), True
    ).cast("int")
    with_header = file_lines.withColumn("header_no", header_no).withColumn(
        "header", F.get("lines", F.col("header_no") - 1)
    )
    per_file = _with_layout(with_header, schemas).select(
        "file_id", DATASET, *_LAYOUT_COLUMNS, "lines"
    )
    lines = per_file.select("*", F.posexplode("lines").alias("at", "text")).drop(
        "lines"
    )
    return _parse_records(
        lines.withColumn("line_no", F.col("at") + 1).repartition("file_id", "line_no"),
        schemas,
        id_column,
    )


def parse_folder(
    spark: SparkSession, folder: str, schemas: Mapping[str, StructType], id_column: str
) -> DataFrame:
    """Like ``parse_files``, but read ``<folder>/<dataset>/*``. The path is the ``file_id``, so files are ordered by name.

    Each task numbers the lines in its own split. A per-split summary with the line offset and the file's header is
    then joined back to the lines. A carriage return at the end of a file is treated as a line terminator.
    """
    raw_lines = spark.read.text(f"{folder}/*/*", lineSep="\n").selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split_start",
        f"split_part(_metadata.file_path, '/', -2) AS {DATASET}",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS text",
    )
    # Split boundaries can change between reads, so materialize the lines with their positions.
    lines = as_parquet(
        raw_lines.where(F.col(DATASET).isin(*schemas)).withColumn(
            "at", F.monotonically_increasing_id()
        )
    )
    splits = _with_layout(_summarize_splits(lines), schemas).select(
        *_SPLIT_KEYS, "shift", *_LAYOUT_COLUMNS
    )
    numbered_lines = (
        Lookup.of(splits, _SPLIT_KEYS)
        .attach(lines)
        .withColumn("line_no", F.col("at") + F.col("shift"))
    )
    return _parse_records(numbered_lines, schemas, id_column)


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return each split's offset from row IDs to line numbers (``shift``), file header and header line number."""
    file_window = Window.partitionBy("file_id")
    lines_before = F.sum("n_lines").over(file_window.orderBy("split_start")) - F.col(
        "n_lines"
    )
    header_candidate = F.expr(
        "IF(opening IS NULL, NULL, struct(opening.at + shift AS header_no, opening.text AS header))"
    )
    return (
        lines.groupBy(*_SPLIT_KEYS, DATASET)
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("min(at) AS first_at"),
            F.expr("min(struct(at, text)) FILTER (WHERE text != '') AS opening"),
        )
        .withColumn("shift", lines_before + 1 - F.col("first_at"))
        .withColumn("opening", F.min(header_candidate).over(file_window))
        .select(*_SPLIT_KEYS, DATASET, "shift", "opening.*")
    )


def _with_layout(df: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Add the layout parsed from ``header``: separator, field count (``width``) and ``positions`` of schema columns."""

    def get_position(name: str) -> Column:
        in_schema = F.col(DATASET).isin(
            [dataset for dataset, schema in schemas.items() if name in schema.names]
        )
        return F.when(
            in_schema, F.array_position("names", name.replace("_", "").lower()) - 1
        ).cast("int")

    names = F.transform(
        _split_fields("header"), lambda name: F.lower(F.replace(name, F.lit("_")))
    )
    layout = {
        "width": F.size("names"),
        "positions": F.array(*map(get_position, _merge_schemas(schemas).names)),
    }
    return (
        df.withColumn("is_spaced", F.col("header").contains(" "))
        .withColumn("names", names)
        .withColumns(layout)
    )


def _parse_records(
    lines: DataFrame, schemas: Mapping[str, StructType], id_column: str
) -> DataFrame:
    records = lines.where("line_no > header_no AND text != ''").withColumn(
        "fields", _split_fields("text")
    )
    return validate_and_cast_records(
        records, _merge_schemas(schemas), id_column, ["file_id", DATASET, "line_no"]
    )


def _merge_schemas(schemas: Mapping[str, StructType]) -> StructType:
    return StructType(
        list(
            {
                field.name: field for schema in schemas.values() for field in schema
            }.values()
        )
    )


def _split_fields(column: str) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    def split_on(separator: str) -> Column:
        raw_fields = F.regexp_extract_all(
            F.concat(column, F.lit(separator)), F.lit(_FIELD_PATTERN.format(separator))
        )
        return F.when(
            F.col(column).contains('"'), F.transform(raw_fields, unquote)
        ).otherwise(F.split(column, separator))

    return F.when(F.col("is_spaced"), split_on(" ")).otherwise(split_on(","))
