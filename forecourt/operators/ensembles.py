"""Additive ensembles of MLlib regression trees, their learning curves and training checkpoints."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import SparkSession

from forecourt.runtime import run_in_parallel
from forecourt.sources.store import Store

Tree = DecisionTreeRegressionModel


class _Ensemble(GBTRegressionModel):
    @property
    def trees(self) -> list[Tree]:
        """Wrap trees lazily. PySpark wraps them all on model creation, which is slower than training another tree."""
        return super().trees


def build_ensemble(
    spark: SparkSession, trees: Sequence[Tree], weight: float
) -> GBTRegressionModel:
    """Build a model that sums ``trees`` scaled by ``weight``, using a public JVM constructor not exposed in PySpark."""
    gateway = spark.sparkContext._gateway
    package = "org.apache.spark.ml.regression"
    java_trees = gateway.new_array(
        getattr(gateway.jvm, f"{package}.DecisionTreeRegressionModel"), len(trees)
    )
    java_weights = gateway.new_array(gateway.jvm.double, len(trees))
    for index, tree in enumerate(trees):
        java_trees[index], java_weights[index] = tree._java_obj, float(weight)
    return _Ensemble(
        getattr(gateway.jvm, f"{package}.GBTRegressionModel")(
            "boosted_trees", java_trees, java_weights
        )
    )


@dataclass(frozen=True)
class LearningCurve:
    """The RMSE after each boosting round. ``validation_rmse`` is empty if there is no validation set."""

    fit_rmse: list[float] = field(default_factory=list)
    validation_rmse: list[float] = field(default_factory=list)

    def __add__(self, other: "LearningCurve") -> "LearningCurve":
        return LearningCurve(
            self.fit_rmse + other.fit_rmse, self.validation_rmse + other.validation_rmse
        )

    @property
    def rounds_run(self) -> int:
        """The number of completed boosting rounds."""
        return len(self.fit_rmse)

    @property
    def best_round(self) -> int:
        """The 1-based round with the lowest validation RMSE, or the last round if there is no validation set."""
        return (
            int(np.argmin(self.validation_rmse)) + 1
            if self.validation_rmse
            else self.rounds_run
        )

    def rounds_due(self, max_rounds: int, patience: int) -> int:
        """Return the number of rounds left to run, assuming the validation RMSE does not improve."""
        return min(max_rounds, self.best_round + patience) - self.rounds_run

    def until_stopped(self, max_rounds: int, patience: int) -> "LearningCurve":
        """Truncate the curve at ``max_rounds``, stopping early after ``patience`` rounds without improvement."""
        best_index = 0
        for index, rmse in enumerate(self.validation_rmse[:max_rounds]):
            if rmse < self.validation_rmse[best_index]:
                best_index = index
            if index - best_index >= patience:
                max_rounds = index + 1
                break
        return LearningCurve(
            self.fit_rmse[:max_rounds], self.validation_rmse[:max_rounds]
        )


@dataclass(frozen=True)
class FitCheckpointStore:
    """Incremental checkpoints for a training run. Each checkpoint's trees and metrics are written once, atomically."""

    store: Store

    def append(
        self, first_round: int, model: GBTRegressionModel, curve: LearningCurve
    ) -> None:
        """Write the checkpoint that starts at ``first_round``."""
        with self.store.new_version(_checkpoint_name(first_round)) as path:
            model.write().session(self.store.spark).save(f"{path}/trees")
            Store(self.store.spark, path).write_record("curve", asdict(curve))

    def curve(self) -> LearningCurve:
        """Return the learning curve across all checkpointed rounds."""
        return sum((curve for _, _, curve in self._legs()), LearningCurve())

    def trees(self, n_rounds: int) -> list[Tree]:
        """Load the trees from the first ``n_rounds`` checkpointed rounds."""

        def load_trees(path: str) -> list[Tree]:
            return (
                GBTRegressionModel.read()
                .session(self.store.spark)
                .load(f"{path}/trees")
                .trees
            )

        loaders = (
            partial(load_trees, path)
            for first_round, path, _ in self._legs()
            if first_round <= n_rounds
        )
        return [
            tree
            for batch in run_in_parallel(self.store.spark, *loaders)
            for tree in batch
        ][:n_rounds]

    def _legs(self) -> Iterator[tuple[int, str, LearningCurve]]:
        first_round = 1
        while self.store.has(_checkpoint_name(first_round)):
            path = self.store.path(_checkpoint_name(first_round))
            curve = LearningCurve(**Store(self.store.spark, path).read_record("curve"))
            yield first_round, path, curve
            first_round += curve.rounds_run


def _checkpoint_name(first_round: int) -> str:
    return f"from_round_{first_round:06d}"
