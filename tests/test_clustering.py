import numpy as np
import pandas as pd
import pytest
from forecourt.operators import segments
from forecourt.operators.segments import SegmentMerger, assign_to_nearest
from forecourt.plans.steps import stages
from tests.support import (
    collect_sorted_rows,
    squared_distances,
)


def create_points_df(spark, points, labels=None):
    labels = [0] * len(points) if labels is None else labels
    rows = zip(
        range(len(points)),
        np.asarray(points, dtype=float).tolist(),
        np.asarray(labels).tolist(),
        strict=True,
    )
    return spark.createDataFrame(rows, "id bigint, point array<double>, segment bigint")


def nearest_centroid_agreement(points, labels, centroids):
    return (squared_distances(points, centroids).argmin(axis=1) == labels).mean()


def test_assign_to_nearest_handles_ties_and_null_segments(spark):
    points_df = create_points_df(spark, [[0, 0]]).drop("segment")
    for labels, expected in (([8, 3], (3, 5.0)), ([None, None], (None, None))):
        assigned_df = assign_to_nearest(
            points_df, create_points_df(spark, [[3, 4], [-4, 3]], labels), "segment", 2
        )
        assert collect_sorted_rows(assigned_df.select("segment", "distance")) == [
            expected
        ]


def test_assign_to_nearest_handles_multiple_broadcast_batches(spark, monkeypatch):
    monkeypatch.setattr(segments, "CENTRES_PER_BROADCAST", 10)
    points, centroids = np.random.default_rng(0).integers(0, 6, (2, 30, 2))
    assigned_df = assign_to_nearest(
        create_points_df(spark, points),
        create_points_df(spark, centroids, range(30)),
        "segment",
        2,
    )
    expected_labels = squared_distances(points, centroids).argmin(axis=1)
    assert collect_sorted_rows(assigned_df.select("id", "segment")) == list(
        enumerate(expected_labels)
    )


@pytest.mark.parametrize(
    ("sizes", "merged"), [((99, 100, 500), [1, 1, 2]), ((99, 5, 50), [0, 1, 2])]
)
def test_merger_only_merges_small_segments_into_large_ones(spark, store, sizes, merged):
    rows = [
        (segment, 10.0 * segment + i % 2)
        for segment, size in enumerate(sizes)
        for i in range(size)
    ]
    df = spark.createDataFrame(rows, "segment bigint, x double")
    SegmentMerger.fit(df, "segment", ["x"]).save(store)
    mapping_df = (
        SegmentMerger.load(store)
        .transform(df)
        .select("segment", "merged_segment")
        .distinct()
    )
    assert collect_sorted_rows(mapping_df) == list(enumerate(merged))


@pytest.fixture(scope="module")
def unfilled(spark, medium_dir):
    return (
        to_pandas_by_listing(stages.read_preprocessed(spark, medium_dir))
        .drop(columns="price")
        .astype(float)
    )


def to_pandas_by_listing(df):
    return df.toPandas().set_index(["dataset", "sale_id"]).sort_index()
