import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.llm import hard_negatives
from forecourt.llm.hard_negatives import mine_hard_negatives
from forecourt.llm.kernels.norm_bounds import (
    MAX_SCORE,
    InvertedIndex,
    Vectors,
    join_tile,
)
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_triplets(
    rows, is_anchor, n_positives=5, n_negatives=5, window=("0.8", "1")
):
    """Compute triplets by scoring every row against every anchor. Rows must be valid and have distinct ids."""
    quantized = [
        (vec_id, np.array([math.floor(256 * x) for x in vector], object), label)
        for vec_id, vector, label in rows
    ]
    min_ratio, max_ratio = map(Fraction, window)
    triplets = []
    for anchor, vector, anchor_label in (row for row in quantized if is_anchor(row[0])):
        scored = [
            (int(other @ vector), vec_id, label)
            for vec_id, other, label in quantized
            if len(other) == len(vector)
        ]
        ranked = sorted(
            (row for row in scored if abs(row[0]) <= MAX_SCORE),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive, _ in [
            row for row in ranked if row[2] == anchor_label and row[1] != anchor
        ][:n_positives]:
            low, high = math.ceil(min_ratio * positive_score), math.floor(
                max_ratio * positive_score
            )
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label and low <= row[0] <= high
            ][:n_negatives]
            triplets += [
                (anchor, positive, rank, row[1], positive_score, row[0])
                for rank, row in enumerate(negatives, 1)
            ]
    return sorted(triplets)


def run_mining(spark, rows, anchor_condition, **options):
    return collect_sorted_rows(
        mine_hard_negatives(
            documents(spark, rows, SCHEMA), F.expr(anchor_condition), **options
        )
    )


def make_vectors(values):
    return Vectors.of(np.arange(len(values)), np.zeros(len(values)), values)


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_skewed_labels_and_clustered_vectors_match_brute_force_across_tiles(
    request, session
):
    rng = np.random.default_rng(13)
    vectors = rng.normal(size=(900, 40)) * rng.lognormal(-2, 0.3, (900, 1))
    vectors[::3] = vectors[0] + 0.002 * vectors[::3]
    vectors[1::9] *= rng.random((100, 40)) < 0.1
    rows = list(
        zip(
            range(-50, 850),
            vectors.tolist(),
            np.minimum(rng.geometric(0.4, 900), 12).tolist(),
            strict=True,
        )
    )
    expected = brute_force_triplets(rows, lambda vec_id: vec_id % 10 == 0)
    assert len(expected) > 1_500
    assert (
        run_mining(
            request.getfixturevalue(session), rows, "vec_id % 10 = 0", tile_values=3_000
        )
        == expected
    )


def test_handles_edge_case_rows_ties_and_few_candidates(spark):
    valid_rows = [
        *[
            (1, [1.0, 0.0], 0),
            (2, [5.0, 0.0], 0),
            (3, [-1.0, 0.0], 0),
            (4, [0.0, 0.0], 0),
            (5, [0.0, 7.0], 1),
        ],
        *[
            (6, [4.0, 0.0], 1),
            (7, [3.999, 0.0], 1),
            (8, [5.0, 0.0], 2),
            (9, [5.004, 0.0], 2),
            (10, [-0.9, 0.0], 1),
        ],
        *[
            (11, [], 0),
            (12, [], 0),
            (13, [], 1),
            (14, [2.0], 0),
            (15, [3e12, 1.0], 0),
            (16, [2.9e12, 1.0], 3),
        ],
        *((vec_id, [0.5, 0.5], vec_id % 2) for vec_id in range(20, 40)),
    ]
    invalid_vectors = [
        None,
        [5.0, None],
        [5.0, math.nan],
        [math.inf, 0.0],
        [1e300, 0.0],
    ]
    invalid_rows = [
        (None, [5.0, 0.0], 1),
        (40, [5.0, 0.0], None),
        *((41, vector, 1) for vector in invalid_vectors),
    ]
    duplicate_id_rows = [valid_rows[5], (8, [5.0, 1.0], 2)]
    actual = run_mining(
        spark,
        [*valid_rows, *invalid_rows, *duplicate_id_rows],
        "true",
        n_positives=3,
        n_negatives=2,
    )
    assert actual == brute_force_triplets(valid_rows, lambda vec_id: True, 3, 2)
    assert [row[3] for row in actual if row[:2] == (1, 2)] == [8, 6]


def test_only_unfilled_windows_are_rejoined(spark, monkeypatch):
    query_counts = []

    def counting_join(
        search, queries_df, original_join=hard_negatives._TopKSearch._join
    ):
        query_counts.append(queries_df.count())
        return original_join(search, queries_df)

    monkeypatch.setattr(hard_negatives._TopKSearch, "_join", counting_join)
    rows = [
        (0, [1.0, 0.0], 0),
        (1, [0.0, 1.0], 1),
        (2, [1.0, 0.0], 0),
        (3, [0.9, 0.5], 1),
        (4, [0.7, 0.45], 2),
    ]
    actual = run_mining(
        spark, rows, "vec_id < 2", n_positives=1, n_negatives=1, window=(0.5, 0.9)
    )
    assert actual == brute_force_triplets(
        rows, lambda vec_id: vec_id < 2, 1, 1, ("0.5", "0.9")
    )
    assert query_counts == [2, 1, 2]


def test_empty_input_returns_no_triplets(spark):
    assert run_mining(spark, [], "true") == []


def test_high_threshold_omits_dimensions_and_prunes_most_pairs():
    values = np.random.default_rng(2).normal(size=(2_000, 64))
    values = (256 * values / np.linalg.norm(values, axis=1, keepdims=True)).astype(
        np.int64
    )
    anchors = make_vectors(values[:50])
    rows = make_vectors(values)
    thresholds = np.full(50, 30_000)
    index = InvertedIndex(anchors, thresholds, 256.0)
    candidates = set(
        zip(*index.candidates(rows, thresholds, np.full(50, MAX_SCORE)), strict=True)
    )
    assert index.cuts.mean() < 54
    assert (
        set(zip(*np.nonzero(values[:50] @ values.T >= 30_000), strict=True))
        <= candidates
    )
    assert len(candidates) < 0.05 * 50 * 2_000


@settings(deadline=None, max_examples=25)
@given(
    st.integers(0, 70),
    st.integers(-30, 30),
    st.integers(0, 20),
    st.integers(1, 4),
    st.booleans(),
)
def test_join_tile_returns_top_k_for_any_score_window(
    n_dims, low, span, top_k, same_label
):
    values = np.random.default_rng(n_dims).integers(-2, 3, (2_100, n_dims))
    ids = np.arange(2_100)
    rows = pa.table(
        {
            "vec_id": ids,
            "label": ids % 3,
            "vector": pa.array(values.tolist(), pa.list_(pa.int64())),
        }
    )
    window = {"key": 0, "threshold": low, "ceiling": low + span, "n_wanted": top_k}
    actual = join_tile(
        rows[:260].append_column("windows", pa.array([[window]] * 260)),
        rows,
        same_label,
    )

    expected = []
    for anchor, scores in enumerate(values[:260] @ values.T):
        is_eligible = (
            ((ids % 3 == anchor % 3) == same_label)
            & (ids != anchor)
            & (low <= scores)
            & (scores <= low + span)
        )
        top_ids = ids[is_eligible][np.argsort(-scores[is_eligible], stable=True)][
            :top_k
        ]
        expected += [(anchor, 0, scores[vec_id], vec_id) for vec_id in top_ids]
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected
