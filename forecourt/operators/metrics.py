"""Regression metrics, baseline comparison and prediction blending."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.arithmetic import is_true, percent
from forecourt.functions.columns import alias_columns
from forecourt.functions.statistics import population_variance

# A model that underperforms the baseline by less than this is considered tied with it.
TIE_TOLERANCES = {"rmse": 5.0, "mae": 2.0, "r2": 0.001}

# Relative tolerance for floating-point error, so identical predictions tie regardless of summation order.
_ROUNDING_TOLERANCE = 1e-12


def regression_metrics(
    df: DataFrame, target: str, prediction: str, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute ``n_pairs``, ``rmse``, ``mae`` and ``r2`` per group, ignoring rows missing the target or prediction."""
    error = F.col(prediction) - F.col(target)
    mse = F.avg(error * error)
    aggregates = {
        "n_pairs": F.count("*"),
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(error)),
        "r2": 1 - F.try_divide(mse, population_variance(target)),
    }
    return (
        df.dropna(subset=[target, prediction])
        .groupBy(*by)
        .agg(*alias_columns(aggregates))
    )


def with_row_groups(df: DataFrame, label_column: str, default_label: str) -> DataFrame:
    """Emit each row twice, with ``row_group`` set once to 'all' and once to its label as a string."""
    group_label = F.coalesce(F.col(label_column).cast("string"), F.lit(default_label))
    return df.withColumn("row_group", F.explode(F.array(F.lit("all"), group_label)))


def compare_with_baseline(
    metrics: DataFrame, model_column: str, baseline: str
) -> DataFrame:
    """Unpivot per-model ``regression_metrics`` to one row per model and metric, and compare each with the baseline."""
    model_name = F.col(model_column)
    value = F.col("metric_value")
    metric = F.col("metric")
    metric_window = Window.partitionBy("metric")
    direction = F.when(metric == "r2", 1.0).otherwise(-1.0)

    def gain_over(reference: Column) -> Column:
        delta = direction * (value - reference)
        return F.when(
            F.abs(delta) <= _ROUNDING_TOLERANCE * F.abs(reference), 0.0
        ).otherwise(delta)

    gain = F.col("gain")
    tolerance = F.map_from_arrays(
        F.lit(list(TIE_TOLERANCES)), F.lit(list(TIE_TOLERANCES.values()))
    )[metric]
    best_model = F.min(F.when(gain_over(F.col("_best")) == 0, model_name)).over(
        metric_window
    )
    return (
        metrics.unpivot(
            [model_column, "n_pairs"], list(TIE_TOLERANCES), "metric", "metric_value"
        )
        .withColumn(
            "baseline_value",
            F.max(F.when(model_name == baseline, value)).over(metric_window),
        )
        .withColumn("_best", direction * F.max(direction * value).over(metric_window))
        .withColumn("gain", gain_over(F.col("baseline_value")))
        .select(
            model_column,
            "metric",
            "n_pairs",
            "metric_value",
            "baseline_value",
            "gain",
            percent(gain, F.abs("baseline_value")).alias("gain_pct"),
            F.when(gain > 0, "better")
            .when(-gain < tolerance, "level")
            .when(gain.isNotNull(), "worse")
            .alias("verdict"),
            is_true(model_name == best_model).alias("is_best"),
        )
    )


def blend(
    df: DataFrame,
    id_column: str,
    model_column: str,
    prediction: str,
    weights: Mapping[str, float],
) -> DataFrame:
    """Return the prediction count ``n_models`` and weighted mean ``blended`` per ID. Weights default to 1."""
    if any(weight <= 0 for weight in weights.values()):
        raise ValueError("blending weights must be positive")
    weight = F.lit(1.0)
    for model_name, model_weight in weights.items():
        weight = F.when(
            F.col(model_column) == model_name, float(model_weight)
        ).otherwise(weight)
    value = F.col(prediction)
    weighted_mean = F.sum(weight * value) / F.sum(F.when(value.isNotNull(), weight))
    clipped_mean = F.least(F.greatest(weighted_mean, F.min(value)), F.max(value))
    return df.groupBy(id_column).agg(
        F.count(value).alias("n_models"), clipped_mean.alias("blended")
    )
