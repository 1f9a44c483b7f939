import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import jaccard, tiles
from forecourt.llm.components import connected_components
from forecourt.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from forecourt.llm.kernels.overlap import (
    SortedSets,
    hamming_lower_bound,
    parity_bitmap,
    has_min_overlap,
)
from forecourt.runtime import small_table
from tests.llm.corpus import (
    to_multiset,
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def brute_force_edges(rows, n, threshold):
    """Return each row's shingle set and the pairs of row indices that meet the Jaccard threshold."""
    texts = [split_words(lower(text or "")) for _, text in rows]
    sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in texts
    ]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    ratio = Fraction(str(threshold))
    return sets, [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and overlap >= ratio * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def brute_force_components(rows, n, threshold):
    """Compute (doc_id, n_shingles, component_id, component_size) for each row by comparing all pairs."""
    (sets, edges), labels = brute_force_edges(rows, n, threshold), list(
        range(len(rows))
    )
    for a, b in edges:
        labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [
            doc_id
            for (doc_id, _), other in zip(rows, labels, strict=True)
            if other == label
        ]
        for label in labels
    ]
    min_ids = [
        min((doc_id for doc_id in group if doc_id is not None), default=None)
        for group in member_ids
    ]
    return [
        (rows[i][0], len(sets[i]), min_ids[i], len(member_ids[i]))
        for i in range(len(rows))
    ]


def make_near_duplicates(rng, n_clusters):
    """Generate clusters of texts by editing earlier members, so that many pairs fall near any threshold."""
    texts = []
    for _ in range(n_clusters):
        cluster = [generate_text(rng, rng.randrange(10, 150)).split()]
        for _ in range(rng.randrange(14)):
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(3)] = generate_text(
                    rng, rng.randrange(3)
                ).split()
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_templated_texts(rng, n_texts, n_fields=12, n_choices=4):
    """Generate texts from one template with low-cardinality fields, so that every shingle is frequent."""
    fixed_parts = [
        " ".join(f"fixed{field}x{word}" for word in range(11))
        for field in range(n_fields)
    ]
    return [
        (
            doc_id,
            " ".join(
                f"value{field}x{rng.randrange(n_choices)} {words}"
                for field, words in enumerate(fixed_parts)
            ),
        )
        for doc_id in range(n_texts)
    ]


@pytest.fixture
def n_verified(monkeypatch):
    """Return a list that records the number of pairs checked by each `_verify` call."""
    counts = []

    def counting_verify(pairs, sets, original_verify=jaccard._verify):
        verified_df = original_verify(pairs, sets)
        counts.append(verified_df.count())
        return verified_df

    monkeypatch.setattr(jaccard, "_verify", counting_verify)
    return counts


@pytest.mark.parametrize(
    ("session", "n", "threshold"), [("spark", 4, 0.85), ("shuffling_spark", 1, 0.2)]
)
def test_groups_match_brute_force(request, session, n, threshold):
    rows = make_near_duplicates(random.Random(n), 40) + make_edge_case_rows()
    groups = group_near_duplicates(
        documents(request.getfixturevalue(session), rows),
        n,
        threshold,
        block_bytes=20_000,
    )
    actual = groups.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    ).collect()
    assert to_multiset(actual) == to_multiset(
        brute_force_components(rows, n, threshold)
    )


def test_similarity_join_returns_each_edge_once(spark):
    rows = make_near_duplicates(random.Random(9), 40)
    edges, members = find_similar_pairs(documents(spark, rows), 3, 0.7)
    actual = edges.collect()
    set_id_by_doc = dict(members.collect())
    sets, expected = brute_force_edges(rows, 3, 0.7)
    assert all(
        (set_id_by_doc[a] == set_id_by_doc[b]) == (sets[a] == sets[b])
        for a, b in expected
    )
    assert to_multiset(actual) == to_multiset(
        {
            tuple(sorted([set_id_by_doc[a], set_id_by_doc[b]]))
            for a, b in expected
            if sets[a] != sets[b]
        }
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (1, make_text("a", 23)),
        (2, make_text("a", 20)),
        (3, make_text("b", 23)),
        (4, make_text("b", 19)),
    ]
    groups = group_near_duplicates(documents(spark, rows), 4, 0.85)
    assert dict(groups.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_pair_is_linked_when_third_text_is_hub_of_its_rarest_shingle(spark):
    def make_words(prefix, n_words):
        return [f"{prefix}{i}" for i in range(n_words)]

    # The synthetic pair shares 92 of 100 shingles, exactly the minimum overlap. The excerpt is the hub of the first
    # shingle, and the long texts make the other shared shingles and the footers more frequent than that one.
    body = make_words("body", 95)
    footers = [make_words("left", 8), make_words("right", 8)]
    pair = [body + footer for footer in footers]
    excerpt = body[:4]
    long_texts = [
        make_words(f"own{i}x", 60) + part
        for i, part in enumerate([body[1:]] * 2 + footers * 8)
    ]
    rows = list(enumerate(map(" ".join, [*pair, excerpt, *long_texts])))
    assert brute_force_edges(rows, 4, 0.85)[1] == [(0, 1)]

    groups = group_near_duplicates(documents(spark, rows), 4, 0.85)
    actual = groups.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    ).collect()
    assert to_multiset(actual) == to_multiset(brute_force_components(rows, 4, 0.85))


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, n_verified
):
    words = generate_text(random.Random(3), 200).split()
    rows = [
        (n, " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]]))
        for n in range(1_500)
    ]
    rows += [(1_500 + n, f"{' '.join(words)} own{n}") for n in range(500)] + [
        (-1, " ".join(words[:150]))
    ]

    monkeypatch.setattr(jaccard, "VISITORS_PER_LANE", 50)
    groups = group_near_duplicates(documents(spark, rows))
    assert to_multiset(groups.select("component_id").collect()) == {
        (0,): 2_000,
        (-1,): 1,
    }
    assert sum(n_verified) < 20 * len(rows)


def test_templated_texts_match_brute_force_with_few_verified_pairs(
    spark, monkeypatch, n_verified
):
    monkeypatch.setattr(tiles, "ROWS_PER_TILE", 40)
    monkeypatch.setattr(jaccard, "PAIRS_PER_LANE", 500)
    rows = make_templated_texts(random.Random(5), 600)
    expected = brute_force_components(rows, 4, 0.85)
    assert 10 < sum(size > 1 for *_, size in expected) < len(rows) / 2

    groups = group_near_duplicates(documents(spark, rows), 4, 0.85)
    assert to_multiset(
        groups.select(
            "doc_id", "n_shingles", "component_id", "component_size"
        ).collect()
    ) == to_multiset(expected)
    n_hub_pairs, n_cross_component_pairs = n_verified
    assert n_hub_pairs < 20 * len(rows)
    assert 0 < n_cross_component_pairs < len(rows)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [
        9_001,
        9_002,
        9_003,
        9_004,
        9_006,
        9_007,
        9_008,
        9_008,
        None,
        None,
        -(2**62),
    ]
    assert to_multiset(deduplicated_df.select("doc_id").collect()) == to_multiset(
        zip(expected_ids)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((1_000 + leaf, 2_000) for leaf in range(50)),
        (7, 7),
        (3_000, 3_000),
    ]
    roots = dict(
        connected_components(small_table(spark, edges, "a bigint, b bigint")).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1_001, 1_050), 2_000], 1_000
    )


def make_sorted_sets(sets):
    return SortedSets.of(
        np.concatenate([sorted(members) for members in sets]),
        np.array([len(members) for members in sets]),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.sets(st.integers(0, 60), min_size=1)] * 2),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_filter_never_overestimates_hamming_distance(pairs):
    sides = [make_sorted_sets(side) for side in zip(*pairs, strict=True)]
    for (left, right), bound in zip(pairs, hamming_lower_bound(*sides), strict=True):
        assert abs(len(left) - len(right)) <= bound <= len(left ^ right)
    overlaps = np.array([len(left & right) for left, right in pairs])
    assert has_min_overlap(*sides, overlaps).all()
    assert not has_min_overlap(*sides, overlaps + 1).any()


def test_suffix_filter_distinguishes_sets_of_equal_size():
    assert (
        hamming_lower_bound(
            make_sorted_sets([range(80)]), make_sorted_sets([range(40, 120)])
        )[0]
        > 60
    )


@settings(deadline=None)
@given(*[st.sets(st.integers(0, 2**63 - 1) | st.integers(0, 1_100))] * 3)
def test_parity_bitmaps_never_overestimate_hamming_distance(
    common, left_extra, right_extra
):
    left = common | left_extra
    right = common | right_extra
    left_bitmap, right_bitmap = (
        parity_bitmap(np.array(list(members), np.int64)) for members in (left, right)
    )
    assert (
        len(left ^ right) % 2
        <= np.bitwise_count((left_bitmap ^ right_bitmap).view(np.uint64)).sum()
        <= len(left ^ right)
    )
