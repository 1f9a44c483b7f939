"""Profiling, assigning and merging segments, whether they come from clustering or another source."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arithmetic import is_true
from forecourt.functions.columns import alias_columns
from forecourt.functions.points import POINT_COL, centroid
from forecourt.functions.statistics import sample_std
from forecourt.kernels.arrays import to_matrix
from forecourt.kernels.centres import measure_nearest
from forecourt.operators.lookup import Lookup
from forecourt.runtime import checkpoint, checkpoint_and_measure
from forecourt.sources.store import Store

MIN_SEGMENT_ROWS = 100
BALANCED_SIZE_RATIO = 0.3
EVEN_SIZE_VARIATION = 0.5
CENTRES_PER_BROADCAST = 50_000

_NEAREST_SCHEMA = "struct<squared_distance: double, label: bigint>"


def nearest_centre(centres: Sequence[Sequence[float]]) -> Column:
    """Return a struct with the ``squared_distance`` from ``point`` to the nearest centre and its index as ``label``.

    Ties go to the first centre. Points must have no missing coordinates. Distances are computed in a vectorized
    UDF, because Spark would evaluate a loop over the centres term by term without codegen.
    """
    centre_matrix = np.array(centres, dtype=float)

    @F.arrow_udf(_NEAREST_SCHEMA)
    def nearest(points: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            measure_nearest(to_matrix(points), centre_matrix),
            ["squared_distance", "label"],
        )

    return nearest(POINT_COL)


def assign_to_nearest(
    points: DataFrame, labelled: DataFrame, segment_col: str, width: int
) -> DataFrame:
    """Assign each point to the segment of ``labelled`` with the nearest centroid, and add the ``distance`` to it."""
    centres = (
        labelled.dropna(subset=segment_col)
        .groupBy(F.col(segment_col).alias("label"))
        .agg(centroid(width))
    )
    return _with_nearest(
        points,
        centres.withColumn("scales", F.array_repeat(F.lit(1.0), width)),
        segment_col,
        width,
    )


def segment_sizes(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count ``n_rows`` for each combination of non-null keys."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("n_rows"))


def size_balance(
    sizes: DataFrame, segment_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute segment size balance metrics per ``by`` group from the output of ``segment_sizes``."""
    size, label = F.col("n_rows"), F.col(segment_col)
    size_ratio = F.min(size) / F.max(size)
    size_cv = F.stddev_samp(size) / F.avg(size)
    aggregates = {
        "n_segments": F.count("*"),
        "n_tiny": F.count_if(size < MIN_SEGMENT_ROWS),
        "largest_segment": F.min_by(label, F.struct(-size, label)),
        "largest_size": F.max(size),
        "smallest_segment": F.min_by(label, F.struct(size, label)),
        "smallest_size": F.min(size),
        "size_ratio": size_ratio,
        "is_balanced": size_ratio > BALANCED_SIZE_RATIO,
        "size_cv": size_cv,
        "is_even": is_true(size_cv < EVEN_SIZE_VARIATION),
    }
    return sizes.groupBy(*by).agg(*alias_columns(aggregates))


@dataclass(frozen=True)
class SegmentMerger:
    """Merges each segment that is too small to train on into the nearest large segment."""

    moves: Lookup

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        segment_col: str,
        columns: Sequence[str],
        min_rows: int = MIN_SEGMENT_ROWS,
    ) -> "SegmentMerger":
        """Map small segments to large ones by centroid distance, scaled by the large segment's standard deviations."""
        aggregates = {
            "is_large": F.count("*") >= min_rows,
            "centre": F.array(*(F.avg(name) for name in columns)),
            "scales": F.array(
                *(F.nullif(sample_std(name), F.lit(0.0)) for name in columns)
            ),
        }
        profiles = checkpoint(
            train.dropna(subset=segment_col)
            .groupBy(segment_col)
            .agg(*alias_columns(aggregates))
        )
        small_segments = profiles.where("NOT is_large").withColumnRenamed(
            "centre", POINT_COL
        )
        large_segments = profiles.where("is_large").withColumnRenamed(
            segment_col, "label"
        )
        mapping = _with_nearest(
            small_segments, large_segments, "merged_segment", len(columns)
        )
        return cls(
            Lookup.of(
                mapping.select(segment_col, "merged_segment", "distance"), [segment_col]
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``merged_segment`` and, for reassigned rows, the ``distance`` between the two segments."""
        return self.moves.attach(df).withColumn(
            "merged_segment", F.coalesce("merged_segment", *self.moves.keys)
        )

    def relabel(self, df: DataFrame) -> DataFrame:
        """Overwrite each row's segment label with its merged label, without adding columns."""
        (segment_col,) = self.moves.keys
        label_lookup = replace(
            self.moves,
            table=self.moves.table.select(
                segment_col, F.col("merged_segment").alias("_merged")
            ),
        )
        return (
            label_lookup.attach(df)
            .withColumn(segment_col, F.coalesce("_merged", segment_col))
            .drop("_merged")
        )

    def save(self, store: Store) -> None:
        """Write the segment mapping to the store."""
        store.write("moves", self.moves.table)

    @classmethod
    def load(cls, store: Store) -> "SegmentMerger":
        """Load a saved merger."""
        mapping = store.read("moves")
        return cls(
            Lookup.of(mapping, mapping.drop("merged_segment", "distance").columns)
        )


def _with_nearest(
    points: DataFrame, centres: DataFrame, name: str, width: int
) -> DataFrame:
    """Add the nearest centre's label as ``name``, and the ``distance`` to it. Ties go to the smallest label.

    Each difference is divided by the centre's own ``scales``, and null terms are skipped.
    Centres are broadcast in batches of bounded size, and each additional batch costs one more pass over the points.
    """
    checkpointed, metrics = checkpoint_and_measure(
        centres.select("label", "centre", "scales"), n=F.count("*")
    )
    n_batches = math.ceil(metrics["n"] / CENTRES_PER_BROADCAST)
    terms = (
        f"coalesce(pow(({POINT_COL}[{i}] - it.centre[{i}]) / it.scales[{i}], 2), 0D)"
        for i in range(width)
    )
    candidate_sql = f"named_struct('squared_distance', {' + '.join(terms)}, 'label', bigint(it.label))"
    nearest = F.expr(
        f"least(_nearest, array_min(transform(_portion, it -> {candidate_sql})))"
    )
    points = points.withColumn("_nearest", F.lit(None).cast(_NEAREST_SCHEMA))
    for batch_index in range(n_batches):
        batch = checkpointed.where(
            F.pmod(F.xxhash64("label"), n_batches) == batch_index
        ).agg(F.collect_list(F.struct("*")))
        with_batch = (checkpoint(points) if batch_index else points).withColumn(
            "_portion", batch.scalar()
        )
        points = with_batch.withColumn("_nearest", nearest).drop("_portion")
    output_columns = {
        name: F.col("_nearest.label"),
        "distance": F.sqrt("_nearest.squared_distance"),
    }
    return points.withColumns(output_columns).drop("_nearest")
