"""Shared steps for price model jobs: validation split, training, prediction, reporting and submission."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import islice, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.listings import ID_COL, PRICE_COL
from forecourt.operators.boosting import (
    PREDICTION,
    VALIDATION,
    BoostedModel,
    BoostingParams,
)
from forecourt.operators.datasets import DATASET, is_train, stack
from forecourt.operators.metrics import regression_metrics
from forecourt.operators.profile import describe
from forecourt.operators.rules import failure_counts
from forecourt.operators.sampling import in_holdout
from forecourt.operators.schema import nan_to_null
from forecourt.plans.steps import stages
from forecourt.plans.steps.outcomes import DataQualityError, Metrics
from forecourt.runtime import checkpoint, run_in_parallel, small_table
from forecourt.sources.delimited import read_csv, write_csv
from forecourt.sources.store import Store

FAST_PARAMS = BoostingParams(
    rounds=1_000,
    learning_rate=0.05,
    min_leaf_rows=5,
    row_share=0.8,
    feature_share=0.8,
    patience=50,
)
SLOW_PARAMS = BoostingParams(
    rounds=5_000, learning_rate=0.02, min_leaf_rows=10, patience=100
)
EXTENDED_PARAMS = replace(SLOW_PARAMS, rounds=8_000)

# Round limits for the draft models that jobs train by default: 1.6 / learning_rate trees, after which shrinkage
# leaves only 4% of the variance that trees can explain unfitted. A run with a higher limit resumes from the draft.
FAST_DRAFT = 32
SLOW_DRAFT = 80

SCORED_COLUMNS = (DATASET, ID_COL, PRICE_COL, VALIDATION)
REPORTED_FEATURES = 20


def with_holdout(listings: DataFrame, target: str = PRICE_COL) -> DataFrame:
    """Flag 20% of labeled training listings for validation. The split is hash-based, so it need not be persisted."""
    return listings.withColumn(
        VALIDATION, is_train() & F.isnotnull(target) & in_holdout(ID_COL)
    )


def fit_price_model(
    store: Store,
    listings: DataFrame,
    params: BoostingParams,
    categories: Mapping[str, list[int]] | None = None,
) -> BoostedModel:
    """Train a price model on all features, resuming from any rounds saved in ``store``. Requires the holdout flag."""
    return BoostedModel.fit(
        listings,
        stages.model_features(listings),
        PRICE_COL,
        ID_COL,
        params,
        categories,
        store,
    )


def learning_curve(spark: SparkSession, model: BoostedModel) -> DataFrame:
    """Return the training and validation RMSE after each boosting round, flagging the best round."""
    rmse_by_round = enumerate(
        zip_longest(model.curve.fit_rmse, model.curve.validation_rmse), start=1
    )
    return small_table(
        spark,
        [
            (round_no, model.params.rounds, *rmse, round_no == model.curve.best_round)
            for round_no, rmse in rmse_by_round
        ],
        "round_no bigint, round_budget bigint, fit_rmse double, validation_rmse double, is_best boolean",
    )


def predict_and_publish(
    store: Store,
    listings: DataFrame,
    model: BoostedModel,
    floor: float | None = 0.0,
    extra_columns: Sequence[str] = (),
    tracked_features: Sequence[str] = (),
) -> DataFrame:
    """Predict prices for all listings, then save the model, submission, error metrics and feature importances."""
    predictions = checkpoint(
        model.predict(listings, floor=floor).select(
            *SCORED_COLUMNS, PREDICTION, *extra_columns
        )
    )
    run_in_parallel(
        store.spark,
        lambda: model.save(store),
        lambda: write_submission(store, predictions),
        lambda: report_errors(store, predictions),
        lambda: report_importances(store, model, tracked_features),
    )
    return predictions


def write_submission(store: Store, predictions: DataFrame) -> None:
    """Write the predicted prices for the scoring listings and report their distribution."""
    submission = predictions.where(~is_train())
    run_in_parallel(
        store.spark,
        lambda: write_prices(store, "submission", submission),
        lambda: store.report(
            "submitted_prices", price_distribution(submission, PREDICTION)
        ),
    )


def write_prices(store: Store, name: str, predictions: DataFrame) -> None:
    """Write predictions as CSV with the columns ``sale_id`` and ``price``."""
    with store.new_version(name) as path:
        write_csv(predictions.select(ID_COL, F.col(PREDICTION).alias(PRICE_COL)), path)


def read_prices(store: Store, name: str) -> DataFrame:
    """Read predictions written by ``write_prices``."""
    return nan_to_null(
        read_csv(
            store.spark,
            store.path(name),
            StructType.fromDDL(f"{ID_COL} bigint, {PRICE_COL} double"),
        )
    )


def price_distribution(prices: DataFrame, column: str) -> Metrics:
    """Return the row count and the mean, exact median, population standard deviation, min and max of the prices."""
    default_stats = {"n_rows": 0} | dict.fromkeys(
        ["mean", "median", "std", "minimum", "maximum"]
    )
    stats = (
        describe(prices, [column])
        .withColumn("std", F.col("population_std"))
        .select(*default_stats)
        .first()
    )
    return stats.asDict() if stats else default_stats


def report_errors(
    store: Store,
    predictions: DataFrame,
    prediction_columns: Sequence[str] = (PREDICTION,),
) -> None:
    """Report RMSE, MAE and R2 for each prediction column, on the validation set and on all labeled listings."""
    subsets = predictions.withColumn(
        "part",
        F.expr(f"explode(IF({VALIDATION}, array('validation', 'all'), array('all')))"),
    )
    metrics = {
        name: regression_metrics(subsets, PRICE_COL, name, ["part"])
        for name in prediction_columns
    }
    store.report("errors", stack(metrics, "column"))


def report_importances(
    store: Store, model: BoostedModel, tracked_features: Sequence[str] = ()
) -> None:
    """Report the number of boosting rounds, the top features and the ranks of ``tracked_features``."""
    ranking = [
        {"feature": feature, "importance": importance, "place": rank}
        for rank, (feature, importance) in enumerate(model.importances.items(), start=1)
    ]
    summary = {
        "round_budget": model.params.rounds,
        "n_rounds": model.curve.rounds_run,
        "ended_by": "patience" if model.ran_out_of_patience else "budget",
        "best_round": model.curve.best_round,
        "most_important": ranking[:REPORTED_FEATURES],
        "watched": [entry for entry in ranking if entry["feature"] in tracked_features],
    }
    store.report("importances", summary)


def get_top_features(model: BoostedModel, n: int) -> dict[str, float]:
    """Return the ``n`` most important features with their importance scores."""
    return dict(islice(model.importances.items(), n))


def check_model_ready(store: Store, listings: DataFrame) -> None:
    """Report negative or missing ratios, and raise ``DataQualityError`` if any power value is null or unclipped."""
    checks = stages.model_ready_checks()
    checks["power"] |= F.isnull("power")
    failures = {
        row.check_name: row.n_failed
        for row in failure_counts(listings, checks).collect()
    }
    store.report("failed_checks", failures)
    if failures["power"]:
        raise DataQualityError(f"{failures['power']} listings have an impossible power")
