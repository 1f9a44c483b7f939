"""Helpers for combining training and scoring data in one DataFrame.

Statistics are fitted on the training rows and applied to all rows, so most operators take a
stacked DataFrame: a union whose ``dataset`` column identifies the source of each row.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATASET = "dataset"
TRAIN = "train"
SCORE = "score"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack(datasets: Mapping[str, DataFrame], source_column: str = DATASET) -> DataFrame:
    """Union the datasets, prepending a column with each row's dataset name."""
    return union_all(
        df.select(F.lit(name).alias(source_column), "*")
        for name, df in datasets.items()
    )


def per_dataset(
    datasets: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to each dataset and stack the results."""
    return stack({name: report_fn(df) for name, df in datasets.items()})


def as_stacked(transform: Callable[[DataFrame], DataFrame], df: DataFrame) -> DataFrame:
    """Apply a transform that expects a stacked DataFrame, treating unstacked input as scoring data."""
    return (
        transform(df)
        if DATASET in df.columns
        else transform(stack({SCORE: df})).drop(DATASET)
    )


def unstack(stacked_df: DataFrame, target: str) -> dict[str, DataFrame]:
    """Split into training and scoring DataFrames, dropping the target from the scoring data."""
    return {
        TRAIN: train_rows(stacked_df),
        SCORE: stacked_df.where(F.col(DATASET) == SCORE).drop(DATASET, target),
    }


def is_train() -> Column:
    """Return a predicate that matches the training rows of a stacked DataFrame."""
    return F.col(DATASET) == TRAIN


def train_rows(stacked_df: DataFrame) -> DataFrame:
    """Return the training rows without the ``dataset`` column."""
    return stacked_df.where(is_train()).drop(DATASET)
