"""Data quality jobs: outlier detection, business rule validation and before/after comparisons of cleaning steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.listings import (
    ANONYMOUS_FEATURES,
    ID_COL,
    LONG_TAILED_FEATURE,
    MAX_KM_PER_YEAR,
    CONTINUOUS_FEATURES,
    PLAUSIBLE_RANGES,
    VALID_POWER_RANGE,
    PRICE_COL,
    RATIO_FEATURES,
)
from forecourt.operators import comparison, outliers, rules
from forecourt.operators.datasets import DATASET, is_train, per_dataset, stack, unstack
from forecourt.operators.features import with_smoothed_ratios
from forecourt.operators.profile import COLUMN, VALUE, duplicate_counts, table_profile
from forecourt.operators.ranking import top_rows
from forecourt.plans.steps import audit, stages
from forecourt.runtime import run_in_parallel
from forecourt.sources.store import Store
from forecourt.sources.tables import (
    read_datasets,
    read_listings,
    read_train,
    with_segment,
)


def data_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the key columns of each dataset using IQR fences, z-scores and business range rules."""
    store = Store.for_job(spark, "data_quality_report", out_dir)
    tables = read_datasets(spark, data_dir)
    audit_results, *_ = run_in_parallel(
        spark,
        lambda: audit.examine_key_columns(
            store, stages.with_car_age(stack(tables)), [DATASET]
        ),
        lambda: store.report("shapes", per_dataset(tables, table_profile)),
        lambda: store.report(
            "repeated_rows",
            per_dataset(tables, lambda df: duplicate_counts(df, ID_COL)),
        ),
    )
    return audit.with_severity(
        stages.densify_report(audit_results, audit.KEY_COLUMNS)
    ).drop("n_rows", "n_missing")


def range_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings in each dataset with out-of-range power, mileage, price or age."""
    tables = read_datasets(spark, data_dir)
    return per_dataset(
        tables,
        lambda df: rules.range_violations(stages.with_car_age(df), PLAUSIBLE_RANGES),
    )


def validate_ratio_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate power and the initial ratio features, reporting a sample of failing IDs for each check."""
    checks = stages.model_ready_checks() | {
        "km_per_year": F.col("km_per_year").between(0, MAX_KM_PER_YEAR)
    }
    tables = read_datasets(spark, data_dir)
    return per_dataset(
        tables, lambda df: rules.validate(_with_initial_ratios(df), checks, ID_COL)
    ).drop("n_rows")


def outlier_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every outlier in price, power, mileage and the long-tailed feature, with the rule it violates."""
    cells = outliers.outlying_cells(
        read_train(spark, data_dir),
        [PRICE_COL, "power", "kilometer", LONG_TAILED_FEATURE],
        ID_COL,
    )
    return cells.withColumnRenamed(VALUE, "cell_value")


def anonymous_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the anonymous features by outlier count and assign each a severity."""
    return outliers.outlier_profile(
        read_train(spark, data_dir), ANONYMOUS_FEATURES
    ).select(
        COLUMN,
        "lower_fence",
        "upper_fence",
        "n_below",
        "n_above",
        "n_outliers",
        "pct",
        "is_flagged",
        "severity",
        "skew",
        "excess_kurtosis",
        "place",
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in both datasets in two scans, using IQR fences from approximate training quartiles."""
    return outliers.approx_outlier_counts(
        read_listings(spark, data_dir), CONTINUOUS_FEATURES
    )


def outliers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outliers in the long-tailed feature by segment to show where they are concentrated."""
    train = read_train(spark, data_dir)
    segmented = with_segment(train, data_dir).dropna(subset="segment")
    return outliers.outliers_by_group(
        segmented, outliers.Fences.fit(train, LONG_TAILED_FEATURE), ["segment"]
    )


def outlier_price_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure the price difference for outliers in the long-tailed feature, to assess whether they are worth keeping."""
    store = Store.for_job(spark, "outlier_price_impact", out_dir)
    train = read_train(spark, data_dir).withColumnRenamed(LONG_TAILED_FEATURE, "v14")
    fences = outliers.Fences.fit(train, "v14")
    impact, _ = run_in_parallel(
        spark,
        lambda: outliers.outlier_impact(train, fences, PRICE_COL),
        lambda: store.report("fences", fences.counts(train)),
    )
    return impact.selectExpr(
        "row_group",
        "n_rows",
        "v14_mean",
        "v14_median",
        "v14_min",
        "v14_max",
        "target_mean AS price_mean",
        "r_target AS r_price",
        "target_gap AS price_gap",
        "target_gap_pct AS price_gap_pct",
    )


def most_extreme_power_listings(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` listings most affected by power clipping."""
    above_limit = stages.with_car_age(_read_above_power_limit(spark, data_dir))
    return top_rows(above_limit, [F.desc("power"), ID_COL], n).select(
        "place", ID_COL, "power", PRICE_COL, "car_age"
    )


def power_clipping_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of power in each dataset before and after clipping."""
    listings = read_listings(spark, data_dir)
    changes = comparison.compare_statistics(
        listings, stages.with_power_clipped(listings), ["power"], [DATASET]
    )
    return stages.densify_report(
        changes, ["power"], statistic=list(comparison.STATISTICS)
    ).drop(COLUMN)


def ratio_recompute_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ratio's distribution and price correlation before and after recomputing it for the final tables."""
    before = _with_initial_ratios(read_listings(spark, data_dir))
    after = stages.to_final(before)
    ratio_cols = list(RATIO_FEATURES)
    changes = comparison.compare_statistics(before, after, ratio_cols, [DATASET])
    distribution_stats = stages.densify_report(
        changes, ratio_cols, statistic=sorted(comparison.STATISTICS.keys() - {"count"})
    )
    correlations = comparison.compare_correlations(
        before, after, ratio_cols, PRICE_COL, [DATASET]
    ).where(is_train())
    return distribution_stats.unionByName(correlations).withColumnRenamed(
        COLUMN, "ratio"
    )


def clipped_rows_ratio_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean ratios before and after clipping for the training listings above the power limit."""
    before = _with_initial_ratios(_read_above_power_limit(spark, data_dir))
    return comparison.compare_means(
        before, stages.to_final(before), list(RATIO_FEATURES), ID_COL
    ).withColumnRenamed(COLUMN, "ratio")


def compare_table_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the raw and final versions of each dataset: added and dropped columns, type changes and missing values."""
    store = Store.for_job(spark, "compare_table_versions", out_dir)
    raw_tables = read_datasets(spark, data_dir)
    final_tables = unstack(stages.read_final(spark, data_dir), PRICE_COL)
    shapes = stack(
        {
            "old": per_dataset(raw_tables, table_profile),
            "new": per_dataset(final_tables, table_profile),
        },
        "version",
    )
    store.report("shapes", shapes.select(DATASET, "version", "n_rows", "n_columns"))
    return stack(
        {
            name: comparison.compare_columns(raw_tables[name], final_tables[name])
            for name in raw_tables
        }
    )


def _with_initial_ratios(listings: DataFrame) -> DataFrame:
    return with_smoothed_ratios(stages.with_car_age(listings), RATIO_FEATURES)


def _read_above_power_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_train(spark, data_dir).where(F.col("power") > VALID_POWER_RANGE[1])
