"""Input tables, each a Parquet file or directory read with an explicit schema.

NaN is converted to null on read, so the rest of the library handles only one kind of missing value.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from forecourt.listings import ID_COL, LISTING_SCHEMA, PRICE_COL, SEGMENT_SCHEMES
from forecourt.operators.datasets import DATASET, SCORE, TRAIN, stack
from forecourt.operators.schema import nan_to_null, require_schema

VERSION_COLUMNS = ("update_id", "changed_at", "arrived_at")
UPDATE_ORDER_COLUMNS = ("changed_at", "update_id")
PARAMETER_PREFIX = "params_"

# Hyperparameters recorded in the trial log, with their types.
TRIAL_PARAMETERS = {
    "iterations": LongType(),
    "learning_rate": DoubleType(),
    "depth": LongType(),
    "l2_leaf_reg": DoubleType(),
    "random_strength": DoubleType(),
    "bagging_temperature": DoubleType(),
    "subsample": DoubleType(),
    "colsample_bylevel": DoubleType(),
    "min_data_in_leaf": LongType(),
    "max_ctr_complexity": LongType(),
}

_SEGMENT_SCHEMA = StructType(
    [StructField(name, LongType()) for name in (ID_COL, *SEGMENT_SCHEMES.values())]
)

SCHEMAS = {
    "train_listings": LISTING_SCHEMA,
    "score_listings": StructType(
        [field for field in LISTING_SCHEMA if field.name != PRICE_COL]
    ),
    "train_segments": _SEGMENT_SCHEMA,
    "score_segments": _SEGMENT_SCHEMA,
    "listing_updates": StructType(
        [
            StructField("update_id", LongType()),
            StructField("changed_at", TimestampNTZType()),
            StructField("arrived_at", TimestampNTZType()),
            *LISTING_SCHEMA,
        ]
    ),
    "export_lines": StructType(
        [
            StructField("file_id", LongType()),
            StructField("line_no", LongType()),
            StructField("line", StringType()),
        ]
    ),
    "listing_files": StructType(
        [
            StructField("file_id", LongType()),
            StructField(DATASET, StringType()),
            StructField("content", StringType()),
        ]
    ),
    "logged_predictions": StructType(
        [
            StructField(ID_COL, LongType()),
            StructField("model_name", StringType()),
            StructField("prediction", DoubleType()),
        ]
    ),
    "tuning_trials": StructType(
        [
            StructField("trial_id", LongType()),
            StructField("study_id", LongType()),
            StructField("rmse", DoubleType()),
            *(
                StructField(PARAMETER_PREFIX + name, data_type)
                for name, data_type in TRIAL_PARAMETERS.items()
            ),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return nan_to_null(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def check_listing_tables(spark: SparkSession, data_dir: str) -> None:
    """Fail if a listing table is missing a declared column, which a normal read would fill with nulls."""
    for name in ("train_listings", "score_listings"):
        require_schema(
            spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name], name
        )


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training listings (sold vehicles)."""
    return read_table(spark, data_dir, "train_listings")


def read_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the training and scoring listings, keyed by dataset name."""
    return {
        dataset: read_table(spark, data_dir, f"{dataset}_listings")
        for dataset in (TRAIN, SCORE)
    }


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the training and scoring listings, with a ``dataset`` column identifying the source."""
    return stack(read_datasets(spark, data_dir))


def with_segment(
    listings: DataFrame,
    data_dir: str,
    scheme: str = "a",
    output_column: str = "segment",
    dataset: str = TRAIN,
) -> DataFrame:
    """Add each listing's segment label for ``scheme``, or null if it has none.

    If ``listings`` has no ``dataset`` column, only the labels for the ``dataset`` argument are read and joined.
    """
    return with_segments(listings, data_dir, {output_column: scheme}, dataset)


def with_segments(
    listings: DataFrame, data_dir: str, schemes: Mapping[str, str], dataset: str = TRAIN
) -> DataFrame:
    """Like ``with_segment``, but add several labels in one join. ``schemes`` maps output column names to schemes."""
    spark = listings.sparkSession
    columns = [
        F.col(SEGMENT_SCHEMES[scheme]).alias(name) for name, scheme in schemes.items()
    ]
    if DATASET not in listings.columns:
        return listings.join(
            read_table(spark, data_dir, f"{dataset}_segments").select(ID_COL, *columns),
            ID_COL,
            "left",
        )
    labels = stack(
        {
            dataset_name: read_table(spark, data_dir, f"{dataset_name}_segments")
            for dataset_name in (TRAIN, SCORE)
        }
    )
    return listings.join(
        labels.select(DATASET, ID_COL, *columns), [DATASET, ID_COL], "left"
    )
