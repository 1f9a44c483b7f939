"""Resumable gradient boosting on squared error (Friedman 2001) with early stopping.

MLlib's booster supports neither warm starts nor early stopping patience, and gives its first tree full weight.
This module instead checkpoints each row's running prediction, initialised to the label mean, and uses MLlib to fit
each new tree to the residuals. The checkpoint is updated after every batch of trees, and a
``FitCheckpointStore`` persists the batches.

Each round depends only on the data, the hyperparameters and the round number: sampling is hash-based, and residuals
are quantised so that their sums are exact in any order. A resumed fit is therefore identical to an uninterrupted one.
"""

import hashlib
import json
import logging
import math
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import double_literal, apply_sql_template
from forecourt.functions.draws import DEFAULT_SEED, random_uniform, random_key
from forecourt.operators.ensembles import (
    FitCheckpointStore,
    LearningCurve,
    Tree,
    build_ensemble,
)
from forecourt.operators.schema import require_columns
from forecourt.operators.vectors import FeatureLayout, to_mllib_input
from forecourt.runtime import (
    RollingCheckpoint,
    cached,
    checkpoint,
    run_in_parallel,
    task_count,
)
from forecourt.sources.store import Store

log = logging.getLogger(__name__)

VALIDATION = "is_validation"
PREDICTION = "prediction"

MIN_ROWS_PER_TASK = 1_500
MAX_ROWS_PER_TASK = 1_000_000

# An interrupted fit loses fewer than this many trees.
ROUNDS_PER_CHECKPOINT = 25

# Below this many training rows, the jobs that populate caches take longer than the scans they save.
MIN_CACHED_ROWS = 50_000

# Two concurrent fits of this size saturate all cores. More would only evict each other's data from executor memory.
LARGE_FIT_ROWS_PER_CORE = 100_000
_large_fit_semaphore = threading.BoundedSemaphore(2)

_VECTOR, _OUTPUT = "_vector", "_output"


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Options that MLlib trees lack, such as a leaf penalty, are not supported.

    Each tree is trained on its own subsample: ``row_share`` of the rows and ``feature_share`` of the features.
    """

    rounds: int
    learning_rate: float
    tree_depth: int = 8
    min_leaf_rows: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    patience: int = 100
    bins: int = 255
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        fractions = self.learning_rate, self.row_share, self.feature_share
        if min(self.rounds, self.patience) < 1 or not all(
            0 < fraction <= 1 for fraction in fractions
        ):
            raise ValueError(
                f"rounds and patience must be at least 1, and rates and shares within (0, 1]: {self}"
            )

    def within(self, max_rounds: int | None) -> "BoostingParams":
        """Return these parameters with ``rounds`` capped at ``max_rounds``, or unchanged if it is None."""
        return (
            self
            if max_rounds is None
            else replace(self, rounds=min(self.rounds, max_rounds))
        )


@dataclass(frozen=True)
class BoostedModel:
    """A ``base`` prediction plus a tree ensemble, with the metadata needed for scoring and interpretation.

    ``importances`` holds each feature's fraction of the total error reduction, in descending order.
    """

    layout: FeatureLayout
    params: BoostingParams
    base: float
    trees: GBTRegressionModel
    curve: LearningCurve
    importances: dict[str, float]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        features: Sequence[str],
        target: str,
        id_column: str,
        params: BoostingParams,
        categories: Mapping[str, list[int]] | None = None,
        progress_store: Store | None = None,
    ) -> "BoostedModel":
        """Fit one model. See ``TrainingSet`` for input requirements and ``TrainingSet.fit`` for ``progress_store``."""
        return TrainingSet.of(labelled_df, features, target, id_column, categories).fit(
            params, progress_store
        )

    @property
    def ran_out_of_patience(self) -> bool:
        """Whether validation error stopped improving and triggered early stopping, so more rounds would not help."""
        return self.curve.rounds_run - self.curve.best_round >= self.params.patience

    def predict(
        self, df: DataFrame, output_column: str = PREDICTION, floor: float | None = None
    ) -> DataFrame:
        """Add a prediction column, clipped to a minimum of ``floor`` if given. Supports streaming DataFrames."""
        require_columns(df, self.layout.features, "the table to predict")
        ensemble = self.trees.copy().setFeaturesCol(_VECTOR).setPredictionCol(_OUTPUT)
        raw_prediction = self.base + F.col(_OUTPUT)
        prediction = (
            raw_prediction
            if floor is None
            else F.greatest(raw_prediction, F.lit(float(floor)))
        )
        scored_df = ensemble.transform(df.select("*", self.layout.vector(_VECTOR)))
        return scored_df.withColumn(output_column, prediction).drop(_VECTOR, _OUTPUT)

    def save(self, store: Store, name: str = "model") -> None:
        """Save the trees and their metadata as a single version."""
        metadata = {
            field: asdict(getattr(self, field))
            for field in ("layout", "params", "curve")
        }
        metadata |= {"base": self.base, "importances": self.importances}
        with store.new_version(name) as path:
            self.trees.write().session(store.spark).save(f"{path}/trees")
            Store(store.spark, path).write_record("description", metadata)

    @classmethod
    def load(cls, store: Store, name: str = "model") -> "BoostedModel":
        """Restore a saved model."""
        path = store.path(name)
        metadata = Store(store.spark, path).read_record("description")
        return cls(
            FeatureLayout(**metadata["layout"]),
            BoostingParams(**metadata["params"]),
            metadata["base"],
            GBTRegressionModel.read().session(store.spark).load(f"{path}/trees"),
            LearningCurve(**metadata["curve"]),
            metadata["importances"],
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors checkpointed to shared storage for reuse across fits.

    The label mean and variance cover training rows only. The ``digest`` changes with any id, feature, label or
    validation flag. All three use single precision, since the last digits of aggregates vary between runs.
    """

    layout: FeatureLayout
    vectors: DataFrame
    n_fitted: int
    n_validation: int
    label_mean: float
    label_variance: float
    digest: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        id_column: str,
        categories: Mapping[str, list[int]] | None = None,
    ) -> "TrainingSet":
        """Build a training set from the rows that have a target. Rows flagged ``is_validation`` are held out.

        Rows are partitioned and sorted by id, since MLlib samples large tables by position to find split points.
        """
        require_columns(df, features, "the table to fit")
        labelled_df = df.dropna(subset=target)
        agg_exprs = [
            F.count("*"),
            *apply_sql_template("any({0} IS NULL OR isnan({0}))", features),
        ]
        n_rows, *missing_flags = (
            labelled_df.where(~F.col(VALIDATION)).agg(*agg_exprs).first()
        )
        if not n_rows:
            raise ValueError(f"there are no rows with a {target} to fit")
        features_with_missing = [
            name
            for name, has_missing in zip(features, missing_flags, strict=True)
            if has_missing
        ]
        splittable_categories = {
            name: values
            for name, values in (categories or {}).items()
            if len(values) < n_rows
        }
        layout = FeatureLayout(
            list(features), features_with_missing, splittable_categories
        )

        n_tasks = task_count(
            df.sparkSession, n_rows, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
        )
        partitioned_df = labelled_df.repartition(
            n_tasks, id_column
        ).sortWithinPartitions(id_column)
        vectors_df = partitioned_df.select(
            random_key(id_column, "boosting").alias("key"),
            F.xxhash64(
                *apply_sql_template(
                    "coalesce(float({0}), float('NaN'))", [*features, target]
                )
            ).alias("checksum"),
            layout.vector("features"),
            F.col(target).cast("double").alias("label"),
            VALIDATION,
        )
        return cls._measured(layout, checkpoint(vectors_df))

    @classmethod
    def _measured(cls, layout: FeatureLayout, vectors_df: DataFrame) -> "TrainingSet":
        stats_df = vectors_df.selectExpr(
            f"count_if(NOT {VALIDATION})",
            f"count_if({VALIDATION})",
            f"float(avg(label) FILTER (WHERE NOT {VALIDATION}))",
            f"float(var_pop(label) FILTER (WHERE NOT {VALIDATION}))",
            f"bit_xor(xxhash64(key, checksum, {VALIDATION}))",
        )
        return cls(layout, vectors_df, *stats_df.first())

    def without_holdout(self) -> "TrainingSet":
        """Return a copy that uses all rows for training."""
        return self._measured(
            self.layout, self.vectors.withColumn(VALIDATION, F.lit(False))
        )

    def fit(
        self, params: BoostingParams, progress_store: Store | None = None
    ) -> BoostedModel:
        """Train until the round limit or early stopping, and keep the trees up to the lowest validation error.

        With ``progress_store``, completed rounds are checkpointed under ``fits`` and reused, both after an
        interruption and by later fits with more rounds or patience. Fits with different data or hyperparameters
        use separate directories and can share a store, but identical fits must not run concurrently.
        """
        booster = _Booster(self, params)
        fit_checkpoints = (
            self._journal(params, progress_store) if progress_store else None
        )
        curve = (
            fit_checkpoints.curve().until_stopped(params.rounds, params.patience)
            if fit_checkpoints
            else LearningCurve()
        )
        trees = fit_checkpoints.trees(curve.rounds_run) if fit_checkpoints else []
        df = self.vectors.withColumn("running", F.lit(self.label_mean))
        pending_trees = trees
        with RollingCheckpoint() as prediction_checkpoint:
            while n_remaining := curve.rounds_due(params.rounds, params.patience):
                if pending_trees:
                    df = prediction_checkpoint.store(
                        booster.advanced(df, pending_trees)
                    )
                with booster.holding(df) as cached_df:
                    pending_trees = booster.grow(
                        cached_df,
                        len(trees) + 1,
                        min(n_remaining, ROUNDS_PER_CHECKPOINT),
                    )
                    errors = booster.errors(cached_df, pending_trees)
                if fit_checkpoints:
                    fit_checkpoints.append(
                        len(trees) + 1, booster.summed(pending_trees), errors
                    )
                trees, curve = trees + pending_trees, curve + errors
                log.info(
                    "boosted %d rounds; the best is round %d",
                    curve.rounds_run,
                    curve.best_round,
                )

        best_trees = trees[: curve.best_round]
        importances = self._importances(best_trees, curve.fit_rmse)
        return BoostedModel(
            self.layout,
            params,
            self.label_mean,
            booster.summed(best_trees),
            curve,
            importances,
        )

    def _journal(
        self, params: BoostingParams, progress_store: Store
    ) -> FitCheckpointStore:
        """Return the checkpoint store keyed by everything that affects a round, which excludes the stopping limits."""
        round_params = {
            name: value
            for name, value in asdict(params).items()
            if name not in ("rounds", "patience")
        }
        fit_key = json.dumps(
            [asdict(self.layout), round_params, self.n_fitted, self.digest],
            sort_keys=True,
        )
        return FitCheckpointStore(
            progress_store.folder(
                f"fits/{hashlib.sha256(fit_key.encode()).hexdigest()[:16]}"
            )
        )

    def _importances(
        self, trees: Sequence[Tree], fit_rmse: list[float]
    ) -> dict[str, float]:
        """Compute feature importances weighted by each tree's actual gain, which MLlib's importances ignore."""
        gains = np.maximum(
            -np.diff([self.label_variance, *np.square(fit_rmse[: len(trees)])]), 0.0
        )
        feature_gains = dict.fromkeys(self.layout.features, 0.0)
        for gain, tree in zip(gains.tolist(), trees, strict=True):
            # A loaded tree's importance vector is truncated after the last slot the tree uses.
            for (name, _), importance in zip(
                self.layout.slots,
                tree.featureImportances.toArray().tolist(),
                strict=False,
            ):
                feature_gains[name] += gain * importance
        total = sum(feature_gains.values()) or 1.0
        return {
            name: feature_gains[name] / total
            for name in sorted(
                feature_gains, key=lambda name: (-feature_gains[name], name)
            )
        }


@dataclass(frozen=True)
class _Booster:
    """Training steps for a single fit, operating on feature vectors with a ``running`` prediction column."""

    training_set: TrainingSet
    params: BoostingParams

    @property
    def is_worth_caching(self) -> bool:
        """Whether the training set is large enough that a scan costs more than the extra job to cache it."""
        return self.training_set.n_fitted >= MIN_CACHED_ROWS

    @contextmanager
    def holding(self, df: DataFrame) -> Iterator[DataFrame]:
        """Persist large inputs to executor disk for one batch of rounds, leaving memory free for tree training."""
        if not self.is_worth_caching:
            yield df
            return
        # Identical plans share a cache entry. A unique no-op filter avoids unpersisting the data of concurrent fits.
        tagged_df = df.where(F.lit(uuid.uuid4().hex).isNotNull())
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        is_large_fit = self.training_set.n_fitted >= LARGE_FIT_ROWS_PER_CORE * n_cores
        with _large_fit_semaphore if is_large_fit else nullcontext(), cached(
            tagged_df, StorageLevel.DISK_ONLY
        ):
            yield tagged_df

    def summed(self, trees: Sequence[Tree]) -> GBTRegressionModel:
        """Build an ensemble from ``trees``, weighting each by the learning rate."""
        return build_ensemble(
            self.training_set.vectors.sparkSession, trees, self.params.learning_rate
        )

    def advanced(self, df: DataFrame, trees: Sequence[Tree]) -> DataFrame:
        """Add the contribution of ``trees`` to each row's running prediction."""
        if not trees:
            return df
        other_columns = (name for name in df.columns if name != "running")
        return (
            self.summed(trees)
            .transform(df)
            .selectExpr(*other_columns, "running + prediction AS running")
        )

    def grow(self, df: DataFrame, first_round: int, n_rounds: int) -> list[Tree]:
        """Fit ``n_rounds`` consecutive trees, each to the residuals of all previous trees."""
        params = self.params
        train_df = df.where(~F.col(VALIDATION))
        learner = DecisionTreeRegressor(
            maxDepth=params.tree_depth,
            minInstancesPerNode=params.min_leaf_rows,
            maxBins=params.bins,
            seed=params.seed,
        )
        is_always_sampled = self._is_always_drawn(train_df)
        residual = self._residual()
        trees = []
        for round_no in range(first_round, first_round + n_rounds):
            is_sampled = (
                random_uniform("key", f"round {round_no}", params.seed)
                < params.row_share
            )
            sample_df = self.advanced(
                train_df.where(is_always_sampled | is_sampled), trees
            ).select("features", residual)
            sample_df = self._with_drawn_features(sample_df, round_no)
            with (
                cached(to_mllib_input(sample_df))
                if self.is_worth_caching
                else nullcontext()
            ):
                trees.append(learner.fit(sample_df))
        return trees

    def errors(self, df: DataFrame, trees: Sequence[Tree]) -> LearningCurve:
        """Compute the RMSE after each new tree, rounded because the last digits depend on row order."""
        ensemble = self.summed(trees)
        residuals_df = df.withColumn("label", F.expr("label - running"))

        def compute_rmse(condition: Column) -> list[float]:
            mse_per_round = ensemble.evaluateEachIteration(
                residuals_df.where(condition), "squared"
            )
            return [float(f"{math.sqrt(mse):.10g}") for mse in mse_per_round]

        fit_rmse, validation_rmse = run_in_parallel(
            df.sparkSession,
            lambda: compute_rmse(~F.col(VALIDATION)),
            lambda: (
                compute_rmse(F.col(VALIDATION))
                if self.training_set.n_validation
                else []
            ),
        )
        return LearningCurve(fit_rmse, validation_rmse)

    def _residual(self) -> Column:
        """Quantise residuals to a power-of-two step, coarse enough that even the sum of squares is exact in a double."""
        _, exponent = math.frexp(
            math.sqrt(self.training_set.n_fitted * self.training_set.label_variance)
        )
        step = double_literal(2.0 ** (exponent - 25))
        return F.expr(f"rint((label - running) / {step}) * {step} AS label")

    def _is_always_drawn(self, train_df: DataFrame) -> Column:
        """Flag a few rows to include in every sample, because MLlib rejects samples with fewer rows than categories."""
        if self.params.row_share == 1:
            return F.lit(True)
        n_rows = 1 + max(
            map(len, self.training_set.layout.categories.values()), default=0
        )
        return (
            F.col("key") <= train_df.select("key").orderBy("key").take(n_rows)[-1].key
        )

    def _with_drawn_features(self, sample_df: DataFrame, round_no: int) -> DataFrame:
        """Zero out the features not sampled for this round. Slot indices are preserved so that trees can be summed."""
        layout = self.training_set.layout
        n_sampled = math.ceil(self.params.feature_share * len(layout.features))
        if n_sampled == len(layout.features):
            return sample_df
        sampled_features = set(
            np.random.default_rng([self.params.seed, round_no]).permutation(
                layout.features
            )[:n_sampled]
        )
        mask = [float(name in sampled_features) for name, _ in layout.slots]
        masked_df = ElementwiseProduct(
            scalingVec=mask, inputCol="features", outputCol="masked"
        ).transform(sample_df)
        return masked_df.select(
            F.col("masked").alias("features", metadata=layout.metadata), "label"
        )
