"""Shared transformations that take raw listings through the featured, preprocessed, final and enriched stages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import calendar_years_between
from forecourt.listings import (
    ANCHOR_FEATURES,
    BRAND_MEASURES,
    DAMAGE_COL,
    DATE_PREFIXES,
    ID_COL,
    LISTING_SCHEMA,
    LONG_TAILED_FEATURE,
    MAX_PLAUSIBLE_POWER,
    MIN_VALID_PRICE,
    OUTLIER_FLAG,
    VALID_POWER_RANGE,
    PRICE_COL,
    PRODUCT_FEATURES,
    RATIO_FEATURES,
    REDUNDANT_FEATURES,
    UNINFORMATIVE_COLUMNS,
)
from forecourt.operators import features
from forecourt.operators.datasets import (
    DATASET,
    SCORE,
    TRAIN,
    per_dataset,
    stack,
    train_rows,
    unstack,
)
from forecourt.operators.encoding import GroupStatistics, Vocabulary
from forecourt.operators.outliers import Fences
from forecourt.operators.profile import COLUMN, missing_counts
from forecourt.operators.scaling import Standardizer
from forecourt.operators.schema import (
    require_columns,
    require_same_columns,
    shared_features,
)
from forecourt.runtime import run_in_parallel, small_table
from forecourt.sources.store import Store
from forecourt.sources.tables import read_listings, read_train


def with_car_age(listings: DataFrame) -> DataFrame:
    """Add ``car_age``: the year of the sale minus the year of first registration."""
    return listings.withColumn(
        "car_age", calendar_years_between("reg_date", "creat_date")
    )


def is_typical() -> Column:
    """Return a predicate matching listings with plausible power and a valid price."""
    return (F.col("power") <= MAX_PLAUSIBLE_POWER) & (
        F.col(PRICE_COL) >= MIN_VALID_PRICE
    )


def log_price() -> Column:
    """Return ``ln(1 + price)``, which is far less skewed than the raw price. Negative prices yield null."""
    return F.when(F.col(PRICE_COL) >= 0, F.log1p(PRICE_COL))


def with_dates_split(listings: DataFrame) -> DataFrame:
    """Replace both date columns with their date parts and the vehicle's age in years and in months."""
    with_parts = features.with_date_parts(listings, DATE_PREFIXES)
    return features.with_age(with_parts, "reg_date", "creat_date", "car_age").drop(
        *DATE_PREFIXES
    )


def fit_brand_statistics(train: DataFrame) -> GroupStatistics:
    """Fit per-brand power and mileage statistics."""
    return GroupStatistics.fit(train, "brand", BRAND_MEASURES)


def require_raw_columns(listings: DataFrame) -> DataFrame:
    """Return the listings unchanged, raising if a raw column required for feature engineering is missing."""
    required_cols = (
        name
        for name in LISTING_SCHEMA.names
        if name not in (PRICE_COL, *UNINFORMATIVE_COLUMNS)
    )
    require_columns(listings, required_cols, "the listing table")
    return listings


def with_row_features(listings: DataFrame) -> DataFrame:
    """Add the date, calendar and ratio features, which are computed independently for each row."""
    return (
        with_dates_split(listings)
        .transform(features.with_season_flags, "creat_month")
        .transform(
            features.with_quarters,
            {"reg_quarter": "reg_month", "creat_quarter": "creat_month"},
        )
        .transform(features.with_smoothed_ratios, RATIO_FEATURES)
    )


def to_featured(listings: DataFrame, brand_stats: GroupStatistics) -> DataFrame:
    """Add the date, calendar, ratio and brand features."""
    return brand_stats.transform(with_row_features(listings))


def to_preprocessed(featured_listings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Drop uninformative columns and encode the damage column, leaving only numeric features."""
    return vocabulary.transform(featured_listings.drop(*UNINFORMATIVE_COLUMNS))


def with_power_clipped(listings: DataFrame) -> DataFrame:
    """Clip power to ``VALID_POWER_RANGE``."""
    return features.clip(listings, "power", *VALID_POWER_RANGE)


def to_final(listings: DataFrame) -> DataFrame:
    """Clip power and recompute the ratios from the clipped values. This step is idempotent."""
    return features.with_safe_ratios(with_power_clipped(listings), RATIO_FEATURES)


def to_enriched(final_listings: DataFrame) -> DataFrame:
    """Drop redundant features and add squared and interaction terms."""
    return features.with_products(
        final_listings.drop(*REDUNDANT_FEATURES), PRODUCT_FEATURES
    )


def with_outlier_flag(listings: DataFrame, train: DataFrame) -> DataFrame:
    """Add a 0/1 flag for listings whose long-tailed feature is outside the IQR fences fitted on ``train``."""
    return listings.withColumn(
        OUTLIER_FLAG, Fences.fit(train, LONG_TAILED_FEATURE).is_outlier().cast("long")
    )


def model_ready_checks() -> dict[str, Column]:
    """Return the validation rules for final listings: power in range, and ratios non-negative and non-null."""
    return {"power": F.col("power").between(*VALID_POWER_RANGE)} | {
        ratio: F.col(ratio) >= 0 for ratio in RATIO_FEATURES
    }


def find_columns_with_nulls(stacked: DataFrame) -> DataFrame:
    """Return the columns with missing values in each dataset, along with their missing counts."""
    return per_dataset(unstack(stacked, PRICE_COL), missing_counts).where(
        "n_missing > 0"
    )


def densify_report(
    report: DataFrame, columns: Sequence[str], **extra_keys: Sequence
) -> DataFrame:
    """Ensure the report has a row for every combination of dataset, column and extra keys, even for empty datasets.

    Price is excluded for the scoring dataset, which has no prices.
    """
    pairs = [(TRAIN, name) for name in columns] + [
        (SCORE, name) for name in columns if name != PRICE_COL
    ]
    join_keys = [DATASET, COLUMN, *extra_keys]
    key_rows = [
        (*pair, *extra_values)
        for pair, *extra_values in product(pairs, *extra_keys.values())
    ]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in report.select(join_keys).dtypes
    )
    return small_table(report.sparkSession, key_rows, schema).join(
        report, join_keys, "left"
    )


def model_features(stacked: DataFrame) -> list[str]:
    """Return the numeric columns common to both datasets, excluding the ID."""
    tables = unstack(stacked, PRICE_COL)
    return shared_features(tables[TRAIN], tables[SCORE], exclude=[ID_COL])


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state for transforming raw listings into model features."""

    brands: GroupStatistics
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, listings: DataFrame) -> "Preparation":
        """Fit the brand statistics on the training rows and the vocabulary on all rows."""
        transformers = run_in_parallel(
            listings.sparkSession,
            lambda: fit_brand_statistics(train_rows(listings)),
            lambda: Vocabulary.fit(listings, DAMAGE_COL),
        )
        return cls(*transformers)

    def preprocessed(self, listings: DataFrame) -> DataFrame:
        """Transform raw listings into numeric features without clipping power."""
        return to_preprocessed(
            to_featured(require_raw_columns(listings), self.brands), self.vocabulary
        )

    def final(self, listings: DataFrame) -> DataFrame:
        """Transform raw listings into the final features used to train most models."""
        return to_final(self.preprocessed(listings))


def read_preprocessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both raw datasets and preprocess them."""
    listings = read_listings(spark, data_dir)
    return Preparation.fit(listings).preprocessed(listings)


def read_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both raw datasets and transform them to the final stage."""
    return to_final(read_preprocessed(spark, data_dir))


def read_anchor_points(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Standardizer]:
    """Return each training listing's ID and ``point`` of standardized anchor features, plus the fitted standardizer."""
    train = read_train(spark, data_dir)
    standardizer = Standardizer.fit(train, ANCHOR_FEATURES)
    return train.select(ID_COL, standardizer.point()), standardizer


def write_stage(store: Store, stacked: DataFrame) -> DataFrame:
    """Write a stage as separate training and scoring tables, then read them back and return their union."""
    tables = unstack(stacked, PRICE_COL)
    written_tables = run_in_parallel(
        store.spark,
        *(partial(store.write, dataset, table) for dataset, table in tables.items()),
    )
    return _validate_and_stack(dict(zip(tables, written_tables, strict=True)))


def read_stage(store: Store) -> DataFrame:
    """Read a stored stage's current training and scoring tables and return their union."""
    return _validate_and_stack(
        {dataset: store.read(dataset) for dataset in (TRAIN, SCORE)}
    )


def _validate_and_stack(tables: Mapping[str, DataFrame]) -> DataFrame:
    require_same_columns(tables[TRAIN], tables[SCORE], PRICE_COL)
    return stack(tables)
