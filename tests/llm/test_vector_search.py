import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm.kernels.cells import Cells
from forecourt.llm.kernels.hnsw import Graph
from forecourt.llm.vector_search import VectorIndex
from tests.llm.corpus import documents

SCHEMA = "vec_id bigint, embedding array<double>"


def exact_nearest_neighbours(vectors, query_id, k):
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [
        int(vec_id)
        for vec_id in np.argsort(-scores, kind="stable")
        if vec_id != query_id
    ][:k]


@pytest.mark.parametrize(
    "shape", ["sphere", "uneven norms", "a third copies", "a third near copies"]
)
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(6_000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven norms":
        vectors *= rng.lognormal(size=(6_000, 1))
    elif shape != "sphere":
        vectors[::3] = vectors[0] + (0.05 if "near" in shape else 0) * vectors[::3]
    vectors_df = documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    results = (
        VectorIndex.build(vectors_df)
        .search(vectors_df.where("vec_id % 20 = 0"), 20, block_values=8_000)
        .collect()
    )

    expected = {
        (query_id, vec_id)
        for query_id in range(0, 6_000, 20)
        for vec_id in exact_nearest_neighbours(vectors, query_id, 20)
    }
    assert len(results) == len(expected)
    assert len(
        expected & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.95 * len(expected)
    assert [row.score for row in results] == pytest.approx(
        [vectors[row.query_id] @ vectors[row.vec_id] for row in results]
    )
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def make_topic_vectors(n_topics, rows_per_topic=100):
    rng = np.random.default_rng(n_topics)
    centroids = rng.normal(size=(n_topics, 32)).repeat(rows_per_topic, axis=0)
    vectors = rng.permutation(centroids + 0.2 * rng.normal(size=centroids.shape))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("n_topics", [12, 60])
def test_queries_on_clustered_data_probe_few_cells_regardless_of_index_size(
    spark, n_topics
):
    vectors = make_topic_vectors(n_topics)
    vectors_df = documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = VectorIndex.build(
        vectors_df, shard_values=600 * 32, sample_values=2_000 * 32
    )
    queries_df = vectors_df.where("vec_id % 20 = 0")
    query_ids = range(0, len(vectors), 20)
    assert index.shards.agg(F.sum("n_ids"), F.count_distinct("cell")).first() == (
        len(vectors),
        n_topics // 3,
    )
    assert index.visits(queries_df, least_rows=50).join(
        index.shards, "cell"
    ).count() <= 2 * len(query_ids)

    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in exact_nearest_neighbours(vectors, query_id, 20)
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(queries_df, 20, beam=50).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.98 * len(
        expected
    )


def test_probe_count_adapts_to_data_distribution():
    unclustered = np.random.default_rng(2).normal(size=(4_000, 32))
    assert Cells.fit(make_topic_vectors(40), 16, k=20, coverage=0.995).n_probes <= 2
    assert (
        Cells.fit(unclustered, 16, k=20, coverage=0.5).n_probes
        < 8
        < Cells.fit(unclustered, 16, k=20, coverage=0.995).n_probes
    )


def test_query_probes_more_cells_until_minimum_row_count_is_reached():
    cells = Cells(np.eye(3, dtype=np.float32), n_probes=1)
    queries = np.array([[3.0, 1.0, 2.0], [1.0, 3.0, 2.0]])
    probe_counts, probed_cells = cells.visits(
        queries, sizes=np.array([2, 50, 8]), least_rows=10
    )
    assert (probe_counts.tolist(), probed_cells.tolist()) == ([2, 1], [0, 2, 1])


def test_splits_oversized_cell_and_searches_unsampled_dimensionality(spark):
    vectors = make_topic_vectors(9)
    vectors[::3] = vectors[0]
    vectors_df = documents(
        spark, [*enumerate(vectors.tolist()), (-1, [1.0]), (-2, [2.0])], SCHEMA
    )
    index = VectorIndex.build(vectors_df, shard_values=200 * 32, sample_values=100 * 32)
    assert index.shards.agg(F.max("n_ids")).first()[0] < 250
    assert index.shards.where("width = 1").first().centre == []
    results = sorted(index.search(vectors_df.where("vec_id IN (-1, 0)"), 3).collect())
    assert [(row.query_id, row.vec_id) for row in results] == [
        (-1, -2),
        (0, 3),
        (0, 6),
        (0, 9),
    ]


def test_exact_search_and_reported_recall_match_brute_force(spark):
    vectors = np.random.default_rng(3).integers(-2, 3, size=(1_200, 24)).astype(float)
    vectors_df = documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = VectorIndex.build(vectors_df, degree=2, beam=2)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    expected = [
        (query_id, vec_id)
        for query_id in range(0, 1_200, 20)
        for vec_id in exact_nearest_neighbours(vectors, query_id, 5)
    ]
    assert [
        (row.query_id, row.vec_id)
        for row in sorted(index.exact_search(queries_df, 5).collect())
    ] == expected

    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(queries_df, 5, beam=6).collect()
    }
    assert (
        index.recall(queries_df, 5, beam=6)
        == len(actual & set(expected)) / len(expected)
        < 0.9
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark, store):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (5, [-1.0, 0.0]),
    ]
    rows += [
        (5, [-3.0, 0.0]),
        (6, [9.0, 9.0, 9.0]),
        (7, [1e200, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = documents(spark, rows, SCHEMA)
    index = VectorIndex(store.write("index", VectorIndex.build(vectors_df).shards))
    results = sorted(
        map(
            tuple,
            index.search(
                vectors_df.where("vec_id NOT IN (2, 3, 4, 5, 7)"), 20
            ).collect(),
        )
    )
    assert results == [
        (1, 1, 7, 1e200),
        (1, 2, 2, 2.0),
        (1, 3, 3, 2.0),
        (1, 4, 4, 2.0),
        (1, 5, 5, -1.0),
    ]


def test_small_shards_are_searched_by_graph_traversal(spark):
    vectors_df = documents(
        spark,
        list(enumerate(np.random.default_rng(5).normal(size=(60, 8)).tolist())),
        SCHEMA,
    )
    index = VectorIndex.build(vectors_df)
    query_df = vectors_df.where("vec_id = 0")
    edgeless_index = VectorIndex(
        index.shards.withColumn(
            "neighbours", F.transform("neighbours", lambda _: F.lit(-1))
        )
    )
    assert index.search(query_df, 100).count() == 59
    assert edgeless_index.search(query_df, 100).count() <= index.shards.count()


def test_empty_tables(spark):
    empty_df = documents(spark, [], SCHEMA)
    single_row_df = documents(spark, [(1, [1.0])], SCHEMA)
    assert VectorIndex.build(empty_df).search(single_row_df, 5).count() == 0
    index = VectorIndex.build(single_row_df)
    assert (
        index.search(empty_df, 5).count() == index.search(single_row_df, 5).count() == 0
    )
    assert index.recall(single_row_df, 5) == 1


def test_hnsw_layers_shrink_and_edges_stay_within_layer():
    graph = Graph.build(
        np.random.default_rng(1).normal(size=(700, 8)).astype(np.float32),
        degree=6,
        beam=20,
    )
    assert graph.layer_sizes.tolist() == [700, 116, 19, 3]
    for level, size in enumerate(graph.layer_sizes):
        for node, slots in enumerate(graph.layer(level)):
            neighbours = slots[slots >= 0].tolist()
            assert 0 < len(neighbours) == len(set(neighbours) - {node})
            assert max(neighbours) < size
