"""Standardization to zero mean and unit variance, and principal component analysis (PCA)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import double_literal, quote_identifier
from forecourt.functions.points import POINT_COL, projection
from forecourt.functions.statistics import population_std
from forecourt.operators.correlation import correlation_matrix


@dataclass(frozen=True)
class Standardizer:
    """Scales each column by its training mean and population standard deviation. Both are None if it had no values."""

    scales: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "Standardizer":
        """Compute the mean and standard deviation of each column in one scan."""
        stats = train.agg(
            *(F.array(F.avg(name), population_std(name)) for name in columns)
        ).first()
        return cls(dict(zip(columns, map(tuple, stats), strict=True)))

    @classmethod
    def identity(cls, columns: Sequence[str]) -> "Standardizer":
        """Return a standardizer that leaves values unchanged."""
        return cls(dict.fromkeys(columns, (0.0, 1.0)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their standardized values. Nulls are preserved, and zero-variance columns become 0."""
        return df.withColumns(
            {name: F.expr(self._scaled(name)) for name in self.scales}
        )

    def point(self) -> Column:
        """Assemble the scaled columns into an array named ``point``, imputing nulls with the mean."""
        return F.expr(
            f"array({', '.join(f'coalesce({self._scaled(name)}, 0D)' for name in self.scales)}) AS {POINT_COL}"
        )

    def _scaled(self, name: str) -> str:
        mean, std = self.scales[name]
        if std == 0:
            return f"IF({quote_identifier(name)} IS NULL, NULL, 0D)"
        return f"({quote_identifier(name)} - {double_literal(mean)}) / {double_literal(std)}"


@dataclass(frozen=True)
class PrincipalComponents:
    """The top principal components of the standardized training data, with their explained variance ratios."""

    standardizer: Standardizer
    axes: list[list[float]]
    explained: list[float | None]

    @classmethod
    def fit(
        cls, train: DataFrame, columns: Sequence[str], k: int = 2
    ) -> "PrincipalComponents":
        """Compute the top ``k`` covariance eigenvectors, each signed so that its largest-magnitude entry is positive."""
        standardizer = Standardizer.fit(train, columns)
        scaled = standardizer.transform(train.select(*columns)).fillna(0.0)
        covariance = np.zeros((len(columns), len(columns)))
        for pair in correlation_matrix(scaled, columns).collect():
            covariance[columns.index(pair.column_a), columns.index(pair.column_b)] = (
                pair.covariance
            )
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        total_variance = float(eigenvalues.sum())
        return cls(
            standardizer,
            [
                (axis * np.sign(axis[np.abs(axis).argmax()])).tolist()
                for axis in eigenvectors.T[::-1][:k]
            ],
            [
                variance / total_variance if total_variance > 0 else None
                for variance in eigenvalues[::-1][:k].tolist()
            ],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the principal component scores as ``pc1``, ``pc2`` and so on."""
        projections = {
            f"pc{i}": projection(axis) for i, axis in enumerate(self.axes, start=1)
        }
        return (
            df.select("*", self.standardizer.point())
            .withColumns(projections)
            .drop(POINT_COL)
        )
