"""Feature screening jobs that identify price predictors and redundant features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.listings import (
    ANCHOR_FEATURES,
    NULLABLE_CATEGORICALS,
    FEATURE_FAMILIES,
    ID_COL,
    MAX_PLAUSIBLE_POWER,
    CONTINUOUS_FEATURES,
    PRICE_COL,
    VEHICLE_FEATURES,
)
from forecourt.operators import correlation, screening
from forecourt.operators.datasets import train_rows
from forecourt.operators.encoding import CATEGORY_LIMIT
from forecourt.operators.profile import COLUMN, cardinality_grade, distinct_counts
from forecourt.operators.ranking import top_rows
from forecourt.operators.schema import numeric_columns, text_columns
from forecourt.plans.steps import stages
from forecourt.runtime import checkpoint, run_in_parallel
from forecourt.sources.store import Store
from forecourt.sources.tables import read_train, with_segment


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of price and the continuous features, excluding listings with implausible power."""
    plausible = read_train(spark, data_dir).where(F.col("power") <= MAX_PLAUSIBLE_POWER)
    return correlation.correlation_matrix(
        plausible, [PRICE_COL, *CONTINUOUS_FEATURES]
    ).drop("covariance")


def price_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw features by their correlation with price."""
    return screening.rank_by_correlation(
        *_read_raw_features(spark, data_dir), PRICE_COL
    )


def redundant_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of raw features so highly correlated that one of the two is redundant."""
    return screening.redundant_pairs(*_read_raw_features(spark, data_dir))


def column_shape_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw features that have low variance or are skewed enough to need a transformation."""
    return screening.shape_screen(*_read_raw_features(spark, data_dir))


def anchor_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select raw features for clustering: the anchor features and any feature correlated with one of them."""
    return screening.anchor_selection(
        *_read_raw_features(spark, data_dir), ANCHOR_FEATURES
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw feature's distinct values to distinguish categorical from continuous features."""
    features = read_train(spark, data_dir).drop(ID_COL, PRICE_COL)
    is_categorical = F.col(COLUMN).isin(text_columns(features)) | (
        F.col("n_distinct") < CATEGORY_LIMIT
    )
    counts = distinct_counts(features, features.columns)
    return counts.withColumns(
        {"grade": cardinality_grade("n_distinct"), "is_categorical": is_categorical}
    )


def segment_top_correlates(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` features most correlated with each nullable categorical column within each segment."""
    segmented = with_segment(read_train(spark, data_dir), data_dir).dropna(
        subset="segment"
    )
    correlates = correlation.top_correlates(segmented, VEHICLE_FEATURES, n, "segment")
    categorical_correlates = correlates.where(
        F.col(COLUMN).isin(*NULLABLE_CATEGORICALS)
    )
    return categorical_correlates.select(
        "segment", COLUMN, "place", "feature", "n_pairs", "r"
    )


def feature_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit every feature in the final training table, reporting redundant pairs and the strongest price correlations."""
    store = Store.for_job(spark, "feature_audit", out_dir)
    train = train_rows(stages.read_final(spark, data_dir))
    feature_stats = screening.audit_features(
        train, FEATURE_FAMILIES, PRICE_COL, count_distinct=FEATURE_FAMILIES["basic"]
    )
    audit_results, _ = run_in_parallel(
        spark,
        lambda: checkpoint(feature_stats.withColumnRenamed("r_target", "r_price")),
        lambda: store.report(
            "redundant_pairs",
            screening.redundant_pairs(
                train, numeric_columns(train, [ID_COL, PRICE_COL])
            ),
        ),
    )
    top_features = top_rows(
        audit_results.select("feature", "r_price"),
        [F.abs("r_price").desc(), "feature"],
        20,
    )
    store.report("strongest_features", top_features)
    return audit_results


def _read_raw_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the training listings with ``car_age`` added, and the names of their numeric feature columns."""
    train = stages.with_car_age(read_train(spark, data_dir))
    return train, numeric_columns(train, exclude=[ID_COL, PRICE_COL])
