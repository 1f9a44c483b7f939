import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.kernels.suffixes import DIFFERENCE_COVER, PERIOD, SuffixSorter
from forecourt.llm.substrings import remove_repeated_passages
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_text


def reference_substring_dedup(rows, window):
    """Yield the expected rows, using a dictionary that maps every byte window to the first document containing it."""
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for rank, data in sorted(texts):
        for pos in range(len(data) - window + 1):
            first_seen.setdefault(data[pos : pos + window], rank)
    for (doc_id, _), (rank, data) in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if first_seen[data[pos : pos + window]] < rank:
                duplicate_mask[pos : pos + window] = b"x" * window
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(data), tuple(
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ), kept_bytes


def collect_results(df):
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


@pytest.mark.parametrize(
    ("session", "window", "hot_signature"),
    [
        ("spark", 50, 20_000),
        ("spark", 50, 3),
        ("spark", 16, 40),
        ("spark", 130, 20_000),
        ("relaying_spark", 50, 10),
    ],
)
def test_substring_dedup_matches_reference(request, session, window, hot_signature):
    spark = request.getfixturevalue(session)
    rng = random.Random(window)
    source = generate_text(rng, 400) + " é€😀" * 30 + "ab" * 100

    def join_random_excerpts():
        starts = rng.choices(range(len(source)), k=rng.randrange(5))
        return "".join(
            source[start : start + rng.randrange(200)]
            + generate_text(rng, rng.randrange(3))
            for start in starts
        )

    rows = [
        (doc_id, join_random_excerpts()) for doc_id in rng.sample(range(150), 150)
    ] + make_edge_case_rows()
    result_df = remove_repeated_passages(
        documents(spark, rows), window, block_bytes=10_000, hot_signature=hot_signature
    )
    assert collect_results(result_df) == to_multiset(
        reference_substring_dedup(rows, window)
    )


def test_duplicates_require_full_window_within_one_document(spark):
    passage = generate_text(random.Random(1), 30)[:50]
    rows = [
        (1, passage[:25]),
        (2, passage[25:]),
        (3, passage),
        (4, passage[:49]),
        (5, f"<{passage}>"),
    ]
    actual = {
        row.doc_id: row.kept.decode()
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert actual == dict(rows) | {5: "<>"}


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "only short"), (2, "only short")]]
)
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert collect_results(
        remove_repeated_passages(documents(spark, rows))
    ) == to_multiset(reference_substring_dedup(rows, 50))


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\0" * 40, b"a", b"ab" * 30, b"\xff", b"abc" * 25]),
        min_size=1,
        max_size=12,
    )
)
def test_concatenated_buckets_form_suffix_array(parts):
    text = b"".join(parts)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        np.arange(len(text)), bucket_size=32
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )
