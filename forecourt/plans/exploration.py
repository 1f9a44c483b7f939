"""Exploratory analysis of the raw listings: row counts, missing values, distributions and price relationships."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.arithmetic import clipped, percent
from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import extract_year_month, year_of
from forecourt.functions.draws import DEFAULT_SEED, random_key
from forecourt.functions.statistics import excess_kurtosis, sample_skewness, sample_std
from forecourt.listings import (
    DAMAGE_COL,
    ID_COL,
    LUXURY_PRICE,
    MAX_PLAUSIBLE_POWER,
    CONTINUOUS_FEATURES,
    MIN_VALID_PRICE,
    PRICE_COL,
)
from forecourt.operators import distributions, profile, sampling
from forecourt.operators.datasets import DATASET, SCORE, TRAIN, per_dataset, stack
from forecourt.operators.moments import StoredProfile, moments_by_batch
from forecourt.operators.profile import COLUMN, VALUE
from forecourt.operators.quantiles import MEDIAN, exact_quantiles
from forecourt.operators.ranking import with_rank
from forecourt.operators.schema import numeric_columns
from forecourt.plans.screening import price_correlation_ranking
from forecourt.plans.steps import stages
from forecourt.runtime import run_in_parallel
from forecourt.sources.store import Store
from forecourt.sources.tables import (
    VERSION_COLUMNS,
    read_datasets,
    read_listings,
    read_table,
    read_train,
)

PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)
SKETCHED_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
CATEGORIES = (
    "brand",
    "body_type",
    "fuel_type",
    "gearbox",
    DAMAGE_COL,
    "seller",
    "reg_year",
)
HISTOGRAM_BINS = {
    PRICE_COL: 100,
    "log_price": 100,
    "power": 100,
    "v_0": 100,
    "v_1": 100,
    "kilometer": 50,
    "car_age": 50,
}
MAX_CHARTED_AGE = 25
FIRST_CHARTED_YEAR = 2005


def preview_listings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` training listings, ordered by ID."""
    return read_train(spark, data_dir).orderBy(ID_COL).limit(n)


def describe_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute missing counts, summary statistics and exact quartiles for the numeric columns of both datasets."""
    store = Store.for_job(spark, "describe_listings", out_dir)
    tables = read_datasets(spark, data_dir)
    store.report(
        "column_types",
        {dataset: dict(table.dtypes) for dataset, table in tables.items()},
    )
    columns = numeric_columns(tables[TRAIN], exclude=[ID_COL])
    count_cols = ["n_rows", "n_missing", "n_values"]
    summary = stages.densify_report(
        profile.describe(stack(tables), columns, [DATASET]), columns
    ).fillna(0, count_cols)
    return summary.select(
        DATASET,
        COLUMN,
        *count_cols,
        "mean",
        "std",
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
    )


def incremental_column_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally profile the training listings by sale month and return the cumulative profile after each month.

    Each month is one batch, and undated sales are assigned to month 0. Months not yet stored in ``out_dir`` are
    profiled in a single scan that skips the files of processed months, then merged in ascending order.
    """
    train = read_train(spark, data_dir)
    store = Store.for_job(spark, "incremental_column_profile", out_dir)
    stored_profile = StoredProfile(
        store.folder("profile"), numeric_columns(train, exclude=[ID_COL])
    )
    processed_months = list(map(int, stored_profile.deliveries))
    sale_date = F.col("creat_date")
    sale_month = F.coalesce(extract_year_month("creat_date"), F.lit(0))

    # Filter on date ranges for predicate pushdown: Parquet statistics cannot skip files based on a derived month.
    is_unprocessed = reduce(
        and_,
        (
            ~sale_date.between(100 * month, 100 * month + 99)
            for month in processed_months
        ),
        F.lit(True),
    )
    new_rows = train.where(
        (is_unprocessed | (sale_date.isNull() & (0 not in processed_months)))
        & ~sale_month.isin(processed_months)
    )
    for month, moments in moments_by_batch(
        new_rows.withColumn("sale_month", sale_month),
        stored_profile.columns,
        "sale_month",
    ):
        stored_profile.add_moments(str(month), moments)
    return stored_profile.history().select(
        F.col("delivery").cast("long").alias("sale_month"),
        *(
            COLUMN,
            "n_rows",
            "n_missing",
            "n_values",
            "mean",
            "std",
            "minimum",
            "maximum",
            "skew",
            "excess_kurtosis",
        ),
    )


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the continuous features and price, including the tails."""
    columns = [*CONTINUOUS_FEATURES, PRICE_COL]
    quantiles = profile.percentiles(
        read_listings(spark, data_dir), columns, PERCENTS, [DATASET]
    )
    return stages.densify_report(quantiles, columns, pct=PERCENTS)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric training columns in a single scan, for when exact statistics are too expensive."""
    train = read_train(spark, data_dir)
    return profile.approx_profile(
        train, numeric_columns(train, exclude=[ID_COL]), SKETCHED_QUANTILES
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns with missing values in either dataset by training missing count, and flag those to impute."""
    counts = per_dataset(read_datasets(spark, data_dir), profile.missing_counts)
    pivot_exprs = {
        f"{dataset}_{metric}": F.max(
            F.when(F.col(DATASET) == dataset, F.col(source_col))
        )
        for dataset in (TRAIN, SCORE)
        for metric, source_col in (("missing", "n_missing"), ("pct", "pct"))
    }
    missing_stats = (
        counts.groupBy(COLUMN)
        .agg(*alias_columns(pivot_exprs))
        .where("train_missing > 0 OR score_missing > 0")
    )
    ranked = with_rank(missing_stats, [F.desc("train_missing"), COLUMN])
    return ranked.withColumn("needs_fill", ~F.col(COLUMN).isin("name", PRICE_COL))


def duplicate_listing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows and listings reposted under a different ID."""
    tables = read_datasets(spark, data_dir) | {
        "updates": read_table(spark, data_dir, "listing_updates")
    }
    return per_dataset(tables, _count_duplicates)


def category_value_counts(
    spark: SparkSession, data_dir: str, top_brands: int = 10
) -> DataFrame:
    """Compute value counts for the categorical training columns, keeping only the most frequent brands."""
    counts = profile.value_counts(
        _read_train_with_reg_year(spark, data_dir), CATEGORIES
    )
    filtered_counts = counts.where(
        (F.col(COLUMN) != "brand") | (F.col("place") <= top_brands)
    )
    return filtered_counts.select(
        COLUMN, "place", "number_value", "text_value", "n_rows", "pct"
    )


def price_summary_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's price statistics and share of the training listings."""
    brand_stats = profile.with_percentages(
        profile.group_summary(read_train(spark, data_dir), ["brand"], PRICE_COL)
    )
    price_cols = ("price_mean", "price_median", "price_std", "price_min", "price_max")
    return brand_stats.dropna(subset="brand").selectExpr(
        "brand", "n_rows", "pct", "n_values AS n_priced", *price_cols
    )


def price_by_car_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price by car age for the training listings, including outliers."""
    agg_exprs = {
        "n_rows": F.count("*"),
        "n_priced": F.count(PRICE_COL),
        "price_mean": F.avg(PRICE_COL),
    }
    return (
        _filter_to_charted_ages(read_train(spark, data_dir))
        .groupBy("car_age")
        .agg(*alias_columns(agg_exprs))
    )


def cleaned_price_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and mean brand-level power by car age, excluding outliers."""
    inliers = read_train(spark, data_dir).where(stages.is_typical())
    with_brand_stats = stages.fit_brand_statistics(inliers).transform(inliers)
    agg_exprs = {
        "n_rows": F.count("*"),
        "price_mean": F.avg(PRICE_COL),
        "brand_power_mean": F.avg("brand_power_mean"),
    }
    return (
        _filter_to_charted_ages(with_brand_stats)
        .groupBy("car_age")
        .agg(*alias_columns(agg_exprs))
    )


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the key columns. Power is clipped so data entry errors do not push most rows into one bin."""
    listings = stages.with_car_age(read_train(spark, data_dir)).withColumns(
        {
            "log_price": stages.log_price(),
            "power": clipped("power", 0, MAX_PLAUSIBLE_POWER),
        }
    )
    return distributions.histograms(listings, HISTOGRAM_BINS).withColumnRenamed(
        COLUMN, "series"
    )


def price_boxes_by_year(
    spark: SparkSession, data_dir: str, n_years: int = 10
) -> DataFrame:
    """Compute box plot statistics for price, overall and for the most frequent recent registration years."""
    train = _read_train_with_reg_year(spark, data_dir)
    recent_rows = train.where(F.col("reg_year") >= FIRST_CHARTED_YEAR)
    top_year_rows = distributions.keep_largest_groups(recent_rows, "reg_year", n_years)
    grouped = train.selectExpr("'all' AS row_group", PRICE_COL).union(
        top_year_rows.selectExpr("string(reg_year)", PRICE_COL)
    )
    box_stats = distributions.box_statistics(
        grouped, PRICE_COL, ["row_group"]
    ).withColumnRenamed("n_values", "n_priced")
    return box_stats.select(
        "row_group",
        "n_rows",
        "n_priced",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_below",
        "n_above",
    )


def price_normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for the training prices. Curvature indicates departure from normality."""
    return distributions.normal_probability_plot(
        read_train(spark, data_dir), PRICE_COL, ID_COL
    )


def scatter_points_every_100th(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to every 100th listing with plausible power, returning price and power for a scatter plot."""
    plausible = read_train(spark, data_dir).where(
        F.col("power").between(0, MAX_PLAUSIBLE_POWER)
    )
    return sampling.every_nth(
        plausible.select(ID_COL, "power", PRICE_COL), 100, [ID_COL]
    ).select("row_no", ID_COL, "power", PRICE_COL)


def sample_listings(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (1_000, 15_000, 20_000),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw reproducible random samples of exact sizes. The samples are nested, so only one scan is needed."""
    largest_sample = sampling.sample_rows(
        read_train(spark, data_dir).select(ID_COL, "brand", PRICE_COL),
        max(sizes),
        ID_COL,
        seed,
    )
    samples = (
        with_rank(largest_sample, [random_key(ID_COL, "sample", seed)], name="draw_no")
        .withColumn("sample_size", F.explode(F.lit(list(sizes)).cast("array<bigint>")))
        .where("draw_no <= sample_size")
    )
    return with_rank(samples, [ID_COL], ["sample_size"]).select(
        "sample_size", "place", ID_COL, "brand", PRICE_COL
    )


def holdout_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out exactly 20% of the training listings for validation using a reproducible random split."""
    return sampling.with_exact_holdout(
        read_train(spark, data_dir).select(ID_COL, "brand"), ID_COL, seed=seed
    )


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the exploratory analysis reports for the training listings and return the summary statistics."""
    store = Store.for_job(spark, "exploration_report", out_dir)
    train = read_train(spark, data_dir)
    sections = {
        "missing_values": lambda: profile.missing_counts(train),
        "duplicates": lambda: _count_duplicates(train),
        "distributions": lambda: column_histograms(spark, data_dir),
        "category_counts": lambda: category_value_counts(spark, data_dir),
        "price_correlations": lambda: price_correlation_ranking(spark, data_dir),
        "listings_per_year": lambda: _read_train_with_reg_year(spark, data_dir)
        .groupBy("reg_year")
        .count(),
        "price_by_age": lambda: price_by_car_age(spark, data_dir),
    }

    def write_section(name: str) -> None:
        store.report(name, sections[name]())

    summary, *_ = run_in_parallel(
        spark,
        lambda: store.write_json("reports/headlines", _compute_summary_stats(train)),
        *(partial(write_section, name) for name in sections),
    )
    return summary


def _compute_summary_stats(train: DataFrame) -> DataFrame:
    with_age = stages.with_car_age(train)
    medians = dict(
        exact_quantiles(
            profile.unpivot_numeric(with_age, [PRICE_COL, "car_age"]),
            VALUE,
            MEDIAN,
            [COLUMN],
        ).collect()
    )
    n_outliers = F.count_if(~stages.is_typical())
    agg_exprs = {
        "n_rows": F.count("*"),
        "n_missing_cells": profile.count_null_cells(train.columns),
        "price_mean": F.avg(PRICE_COL),
        "price_median": F.lit(medians.get(PRICE_COL)).cast("double"),
        "price_std": sample_std(PRICE_COL),
        "price_skewness": sample_skewness(PRICE_COL),
        "price_kurtosis": excess_kurtosis(PRICE_COL),
        "car_age_mean": F.avg("car_age"),
        "car_age_median": F.lit(medians.get("car_age")).cast("double"),
        "max_power": F.max("power"),
        f"n_power_over_{MAX_PLAUSIBLE_POWER}": F.count_if(
            F.col("power") > MAX_PLAUSIBLE_POWER
        ),
        f"n_price_under_{MIN_VALID_PRICE}": F.count_if(
            F.col(PRICE_COL) < MIN_VALID_PRICE
        ),
        f"n_price_over_{LUXURY_PRICE}": F.count_if(F.col(PRICE_COL) > LUXURY_PRICE),
        "n_to_remove": n_outliers,
        "pct_to_remove": percent(n_outliers, F.count("*")),
    }
    return with_age.agg(*alias_columns(agg_exprs))


def _count_duplicates(table: DataFrame) -> DataFrame:
    counts = {
        "all_columns": profile.duplicate_counts(table, ID_COL),
        "without_ids": profile.duplicate_counts(table.drop(ID_COL, *VERSION_COLUMNS)),
    }
    return stack(counts, "compared")


def _read_train_with_reg_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_train(spark, data_dir).withColumn("reg_year", year_of("reg_date"))


def _filter_to_charted_ages(listings: DataFrame) -> DataFrame:
    return stages.with_car_age(listings).where(F.col("car_age") <= MAX_CHARTED_AGE)
