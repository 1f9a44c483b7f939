import gc
import tracemalloc
from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.kernels.arrays import from_matrix
from forecourt.kernels.nearest import find_nearest_donors
from forecourt.kernels.regions import build_kd_tree, find_regions_in_radius
from forecourt.operators import blocks, neighbours
from forecourt.operators.neighbours import DonorIndex
from tests.support import get_cached_rdd_ids, nan_rms_distances, collect_sorted_rows

K = 4
DONOR_SCHEMA = "space bigint, donor_id bigint, point array<double>"
REQUEST_SCHEMA = "space bigint, row int, slot int, point array<double>"


def make_points_with_nans(n, seed):
    """Generate points on a coarse grid to force distance ties, including NaNs, many duplicates and mostly-NaN rows."""
    rng = np.random.default_rng(seed)
    points = rng.integers(0, [200, 40, 5, 2], (n, 4)).astype(float)
    points[rng.random(n) < 1 / 3] = [100, 20, 1, 1]
    points[rng.random(points.shape) < 0.15] = np.nan
    points[:3] = [[np.nan] * 4, [np.nan, np.nan, np.nan, 1], [1e9, np.nan, 0, 0]]
    return points


def brute_force_neighbours(point, slot, donors):
    distances = nan_rms_distances(point, donors, slot)
    return [
        row
        for row in np.argsort(distances, kind="stable")[:K].tolist()
        if np.isfinite(distances[row])
    ]


def to_nullable_list(point):
    return [None if np.isnan(value) else float(value) for value in point]


@pytest.mark.parametrize("seed", range(5))
def test_block_search_matches_brute_force(seed):
    donors = make_points_with_nans(3_000, seed)
    points = make_points_with_nans(600, seed + 100)
    rows, slots = np.nonzero(np.isnan(points))
    distances, indices = find_nearest_donors(
        points[rows], slots, np.full(len(rows), np.inf), donors, K, 1.0
    )
    for i, (row, slot) in enumerate(zip(rows, slots, strict=True)):
        assert indices[i][np.isfinite(distances[i])].tolist() == brute_force_neighbours(
            points[row], slot, donors
        )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize("far_off", [0.0, 1e12, 1e200, np.inf])
def test_finds_donors_on_radius_boundary_despite_outliers(far_off):
    donors = make_points_with_nans(2_000, 1) / 7
    points = make_points_with_nans(300, 2) / 7
    donors[5, 1] = far_off
    rows, slots = np.nonzero(np.isnan(points))
    unbounded_distances, _ = find_nearest_donors(
        points[rows], slots, np.full(len(rows), np.inf), donors, K, 1.0
    )
    distances, indices = find_nearest_donors(
        points[rows], slots, unbounded_distances[:, -1], donors, K, 1.0
    )
    for i, (row, slot) in enumerate(zip(rows, slots, strict=True)):
        assert indices[i][np.isfinite(distances[i])].tolist() == brute_force_neighbours(
            points[row], slot, donors
        )


def measure_peak_memory(func):
    func()
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_radius_search_allocates_one_value_per_pair():
    donors = np.random.default_rng(0).random((380, 4))
    query_args = donors[:170], np.zeros(170, dtype=int), np.full(170, 1e-3)
    assert (
        measure_peak_memory(lambda: find_nearest_donors(*query_args, donors, K, 1.0))
        < 2 * 170 * 380 * donors.itemsize
    )


def test_build_kd_tree_does_not_copy_input():
    donors = np.random.default_rng(0).random((20_000, 23))
    assert (
        measure_peak_memory(
            lambda: build_kd_tree(donors, 2_000, useful=np.arange(23) > 0)
        )
        < donors.nbytes / 3
    )


def test_block_search_copies_unsorted_donors_once():
    rng = np.random.default_rng(0)
    points = rng.integers(0, 2, (30_000, 23)).astype(float)
    ids = rng.permutation(30_000)
    table = pa.table({"donor_id": ids, "point": from_matrix(points[ids])})
    donors = pa.Table.from_batches(table.to_batches(max_chunksize=7_000))
    requests = pa.table(
        {"slot": [0] * 5, "radius": [np.inf] * 5, "point": from_matrix(points[:5])}
    )

    def search():
        return neighbours._search_block(requests, donors, K, 1.0)["finds"].to_pylist()

    neighbour_ids = [[match["donor_id"] for match in matches] for matches in search()]
    assert neighbour_ids == [
        brute_force_neighbours(point, 0, points) for point in points[:5]
    ]
    assert measure_peak_memory(search) < 2 * points.nbytes


def test_block_search_frees_memory_without_garbage_collection():
    donors = np.random.default_rng(0).random((20_000, 8))
    query_args = donors[:50], np.zeros(50, dtype=int), np.full(50, np.inf)
    find_nearest_donors(*query_args, donors, K, 1.0)
    gc.disable()
    tracemalloc.start()
    try:
        for _ in range(5):
            find_nearest_donors(*query_args, donors, K, 1.0)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert retained_bytes < donors.nbytes


def test_routing_memory_does_not_grow_with_request_count():
    points = np.random.default_rng(0).random((10_000, 30))
    tree, regions = build_kd_tree(points, 2_500, useful=np.ones(30, dtype=bool))
    layout = blocks.BlockLayout(
        [0], SimpleNamespace(value={0: {None: (tree, np.arange(len(regions) + 1))}})
    )
    route = layout.further_visits(
        SimpleNamespace(mapInArrow=lambda func, _: func, schema=None), 1.0
    )
    block_keys = dict.fromkeys(
        ["view", "space", "block"], np.zeros(len(points), dtype=np.int64)
    )
    batch = pa.record_batch(
        block_keys
        | {"point": from_matrix(points), "radius": np.full(len(points), np.inf)}
    )

    def measure_routing_memory(n_batches):
        tracemalloc.start()
        try:
            n_visits = sum(visits.num_rows for visits in route([batch] * n_batches))
            assert n_visits == n_batches * len(points) * (len(regions) - 1)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_routing_memory(10) < 1.5 * measure_routing_memory(2)


def test_prunes_regions_outside_radius():
    points = np.random.default_rng(0).random((10_000, 2))
    tree, regions = build_kd_tree(points, 100, useful=np.array([True, True]))
    n_visits = sum(
        len(rows)
        for _, rows in find_regions_in_radius(tree, points, np.full(len(points), 1e-4))
    )
    assert n_visits < 0.05 * len(points) * len(regions)


@pytest.mark.parametrize(
    ("demand", "has_own_view"),
    [({0: 5, 1: 5_000}, False), ({0: 5_000, 1: 5_000}, True)],
)
def test_replicates_donors_only_for_frequently_missing_high_spread_axis(
    spark, demand, has_own_view
):
    donors_df = spark.range(4_000).selectExpr(
        "0L AS space",
        "id AS donor_id",
        "array(double(id), double(id % 2)) AS point",
        "xxhash64(id) AS salt",
    )
    assigned_df = blocks.BlockLayout.plan(
        donors_df, 4_000, demand, block_rows=200
    ).place_donors(donors_df)
    assert assigned_df.count() == (8_000 if has_own_view else 4_000)
    assert (
        max(
            row["count"]
            for row in assigned_df.groupBy("view", "block").count().collect()
        )
        < 400
    )


@pytest.mark.parametrize(
    ("session", "sample_rows", "few_requests"),
    [("spark", 10_000, 10_000), ("shuffling_spark", 30, 0)],
    ids=["many blocks", "thin sample and crowded blocks"],
)
def test_join_matches_brute_force(
    request, monkeypatch, session, sample_rows, few_requests
):
    spark = request.getfixturevalue(session)
    monkeypatch.setattr(blocks, "MAX_SAMPLE_ROWS", sample_rows)
    monkeypatch.setattr(neighbours, "FEW_REQUESTS", few_requests)
    donors = {
        0: make_points_with_nans(1_200, 1),
        1: make_points_with_nans(3, 2),
        2: np.empty((0, 4)),
    }
    points = make_points_with_nans(300, 3)
    points[150:, 0] = np.nan
    request_keys = [
        (space, int(row), int(slot))
        for space in donors
        for row, slot in np.argwhere(np.isnan(points))
    ]

    donor_rows = [
        (space, donor_id, to_nullable_list(point))
        for space, pool in donors.items()
        for donor_id, point in enumerate(pool)
    ]
    requests_per_slot = Counter(slot for _, _, slot in request_keys)
    index = DonorIndex.build(
        spark.createDataFrame(donor_rows, DONOR_SCHEMA),
        K,
        requests_per_slot,
        block_rows=20,
    )
    requests = [
        (space, row, slot, to_nullable_list(points[row]))
        for space, row, slot in request_keys
    ]
    result_df = index.search(spark.createDataFrame(requests, REQUEST_SCHEMA))
    expected = [
        (
            space,
            row,
            slot,
            brute_force_neighbours(points[row], slot, donors[space]) or None,
        )
        for space, row, slot in request_keys
    ]
    assert (
        collect_sorted_rows(
            result_df.select("space", "row", "slot", "neighbours.donor_id")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("session", "few_requests"),
    [("spark", 10_000), ("spark", 0), ("shuffling_spark", 0)],
    ids=["plain", "crowded blocks", "no broadcasts"],
)
def test_large_index_search_is_exact_and_scans_donors_once(
    request, monkeypatch, session, few_requests
):
    spark = request.getfixturevalue(session)
    monkeypatch.setattr(neighbours, "FEW_DONORS", 0)
    monkeypatch.setattr(neighbours, "FEW_REQUESTS", few_requests)
    donors = make_points_with_nans(600, 1)
    points = make_points_with_nans(300, 3)
    donors_df = spark.createDataFrame(
        [
            (0, donor_id, to_nullable_list(point))
            for donor_id, point in enumerate(donors)
        ],
        DONOR_SCHEMA,
    )
    index = DonorIndex.build(donors_df, K, demand={}, block_rows=20)
    n_candidates = sum(
        min(n, K)
        for n in Counter(tuple(to_nullable_list(point)) for point in donors).values()
    )
    assert index.n_donors == index.donors.count() == n_candidates

    n_read = spark.sparkContext.accumulator(0)
    cached_ids_before = get_cached_rdd_ids(spark)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    requests = [
        (0, int(row), int(slot), to_nullable_list(points[row]))
        for row, slot in np.argwhere(np.isnan(points))
    ]
    instrumented_index = replace(
        index, donors=index.donors.mapInArrow(count_rows, index.donors.schema)
    )
    result_df = instrumented_index.search(
        spark.createDataFrame(requests, REQUEST_SCHEMA)
    )
    expected = [
        (row, slot, brute_force_neighbours(points[row], slot, donors) or None)
        for _, row, slot, _ in requests
    ]
    assert (
        collect_sorted_rows(result_df.select("row", "slot", "neighbours.donor_id"))
        == expected
    )
    assert (
        n_read.value == n_candidates and get_cached_rdd_ids(spark) <= cached_ids_before
    )


def test_saved_index_is_exact_and_reads_only_visited_blocks(spark, store):
    donors = np.random.default_rng(4).random((2_000, 3)) * [1_000, 5, 1]
    donors_df = spark.createDataFrame(
        [
            (0, donor_id, to_nullable_list(point))
            for donor_id, point in enumerate(donors)
        ],
        DONOR_SCHEMA,
    )
    DonorIndex.build(donors_df, K, demand={}, block_rows=100).save(store)

    def assert_matches_brute_force(points):
        requests = [
            (0, row, int(np.isnan(point).argmax()), to_nullable_list(point))
            for row, point in enumerate(points)
        ]
        result_df = DonorIndex.load(store).search(
            spark.createDataFrame(requests, REQUEST_SCHEMA)
        )
        expected = [
            (row, brute_force_neighbours(points[row], slot, donors))
            for _, row, slot, _ in requests
        ]
        assert (
            collect_sorted_rows(result_df.select("row", "neighbours.donor_id"))
            == expected
        )

    assert_matches_brute_force(
        np.where(np.eye(3)[np.arange(90) % 3], np.nan, donors[:90] + 0.1)
    )
    files = list(Path(store.path("donor_index")).rglob("*.parquet"))
    out_of_range_files = [
        file for file in files if min(pq.read_table(file)["point"].to_pylist())[0] > 150
    ]
    assert len(out_of_range_files) > 0.7 * len(files)
    for file in out_of_range_files:
        # Deliberately corrupt the Parquet file so that reading it would fail.
        file.write_text("not a table")
    assert_matches_brute_force(np.array([[40.0, 2.0, np.nan], [93.0, np.nan, 0.5]]))
    assert_matches_brute_force(np.empty((0, 3)))
