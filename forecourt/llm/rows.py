"""Isolate input columns from an operator's working columns to avoid name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns


def nest(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add ``working_columns`` at the top level."""
    return df.select(F.struct("*").alias("row"), *alias_columns(working_columns))


def unnest(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Unpack the struct created by ``nest`` and add ``result_columns``, overwriting columns of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns
            | dict(zip(result_columns, alias_columns(result_columns), strict=True))
        ).values()
    )
