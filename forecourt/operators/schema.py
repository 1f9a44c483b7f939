"""Column selection and schema validation. Nothing here triggers a Spark job."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructType

from forecourt.functions.columns import quote_identifier


class SchemaError(ValueError):
    """Raised when a table does not have the columns or types that a step requires."""


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the string column names, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def shared_features(
    train: DataFrame, other: DataFrame, exclude: Collection[str] = ()
) -> list[str]:
    """Return the numeric column names common to both tables, in the order of ``train``."""
    other_columns = set(numeric_columns(other))
    return [name for name in numeric_columns(train, exclude) if name in other_columns]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise sort NaN above every number and propagate it through averages."""
    float_cols = {
        f.name for f in df.schema if isinstance(f.dataType, DoubleType | FloatType)
    }
    template = "IF(isnan({0}), NULL, {0}) AS {0}"
    return df.selectExpr(
        *(
            (template if name in float_cols else "{0}").format(quote_identifier(name))
            for name in df.columns
        )
    )


def require_columns(df: DataFrame, columns: Iterable[str], table_label: str) -> None:
    """Raise ``SchemaError`` if any of ``columns`` is missing."""
    present = set(df.columns)
    if missing := [name for name in columns if name not in present]:
        raise SchemaError(f"{table_label} lacks the columns {missing}")


def require_schema(df: DataFrame, schema: StructType, table_label: str) -> None:
    """Raise ``SchemaError`` if a column of ``schema`` is missing or has a different type."""
    require_columns(df, schema.names, table_label)
    if mismatched := [
        f.simpleString() for f in schema if df.schema[f.name].dataType != f.dataType
    ]:
        raise SchemaError(f"{table_label} must have the column types {mismatched}")


def require_same_columns(train: DataFrame, score: DataFrame, target: str) -> None:
    """Raise ``SchemaError`` unless ``score`` has the same column names and types as ``train`` without ``target``."""
    if mismatched := set(train.drop(target).dtypes) ^ set(score.dtypes):
        raise SchemaError(
            f"the training and scoring tables differ in {sorted(mismatched)}"
        )
