"""Assemble feature columns into vectors for MLlib tree models."""

import math
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import double_literal, quote_identifier

BELOW_ALL, ABOVE_ALL = -1e300, 1e300


@dataclass(frozen=True)
class FeatureLayout:
    """Mapping from feature columns to vector slots.

    MLlib trees do not support missing values, so each feature in ``with_gaps`` gets two slots: one fills missing
    values with a sentinel below all other values, and the other with a sentinel above them. By choosing a slot, each
    split learns which branch missing values should take. Other features use only the low sentinel.

    Features in ``categories`` are truncated to integers and treated as nominal. Missing
    and unseen values share one extra category.
    """

    features: list[str]
    with_gaps: list[str] = field(default_factory=list)
    categories: dict[str, list[int]] = field(default_factory=dict)

    @cached_property
    def slots(self) -> list[tuple[str, float]]:
        """The feature name and missing-value sentinel for each vector slot."""
        nullable_numeric = (
            name for name in self.with_gaps if name not in self.categories
        )
        return [
            *((name, BELOW_ALL) for name in self.features),
            *((name, ABOVE_ALL) for name in nullable_numeric),
        ]

    @property
    def metadata(self) -> dict[str, Any]:
        """The column metadata that tells MLlib which slots are categorical."""
        nominal_attrs = [
            {
                "idx": self.features.index(name),
                "name": name,
                "num_vals": len(values) + 1,
            }
            for name, values in self.categories.items()
        ]
        return {
            "ml_attr": {
                "attrs": {"nominal": nominal_attrs} if nominal_attrs else {},
                "num_attrs": len(self.slots),
            }
        }

    def vector(self, output_col: str) -> Column:
        """Build the feature vector column, aliased as ``output_col``."""
        values = F.expr(
            f"array({', '.join(self._value(*slot) for slot in self.slots)})"
        )
        return array_to_vector(values).alias(output_col, metadata=self.metadata)

    def _value(self, name: str, fill_value: float) -> str:
        if name in self.categories:
            literals = ", ".join(f"{value}L" for value in self.categories[name])
            return f"double(coalesce(array_position(array({literals}), try_cast({quote_identifier(name)} AS BIGINT)), 0))"
        return f"coalesce(nanvl(double({quote_identifier(name)}), NULL), {double_literal(fill_value)})"


def to_mllib_input(df: DataFrame) -> DataFrame:
    """Select ``label``, ``weight`` and ``features`` using exactly the same finite-value checks as MLlib trees.

    MLlib scans this projection three times per tree, and validating every value costs more than fitting the tree.
    Because the expressions match, Spark serves those scans from the cache while the result is cached. If MLlib
    changes its checks, the cache no longer matches and training is slower but still correct.
    """
    label = F.col("label").cast("double")
    vector = F.col("features")
    is_infinite = (label == -math.inf) | (label == math.inf)
    has_non_finite = F.exists(
        F.unwrap_udt(vector).getField("values"),
        lambda value: value.isNaN() | (value == -math.inf) | (value == math.inf),
    )

    def build_error_expr(message: str, value: Column) -> Column:
        return F.raise_error(F.concat(F.lit(f"{message}, but got "), value))

    return df.withColumn("label", label).select(
        F.when(
            label.isNull() | label.isNaN(),
            F.raise_error("Labels MUST NOT be Null or NaN"),
        )
        .when(is_infinite, build_error_expr("Labels MUST NOT be Infinity", label))
        .otherwise(label)
        .alias("label"),
        F.lit(1.0).alias("weight"),
        F.when(vector.isNull(), F.raise_error("Vectors MUST NOT be Null"))
        .when(
            has_non_finite,
            build_error_expr(
                "Vector values MUST NOT be NaN or Infinity", vector.cast("string")
            ),
        )
        .otherwise(vector)
        .alias("features"),
    )
