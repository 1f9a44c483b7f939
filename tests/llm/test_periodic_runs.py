import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.kernels.periods import RunFinder
from forecourt.llm.periodic_runs import collapse_periodic_runs, find_periodic_runs
from tests.llm.corpus import (
    CLASHING_NAMES,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

# Nested repetitions of phrases drawn from a small vocabulary.
PERIODIC_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 3), max_size=5),
    lambda inner: st.builds(
        lambda parts, n: sum(parts, []) * n,
        st.lists(inner, max_size=3),
        st.integers(1, 4),
    ),
    max_leaves=6,
)


def brute_force_runs(words, min_length=24, min_repeats=3):
    """Return runs as (start, length, period) by comparing the whole text with itself at every lag."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for lag in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.r_[True, word_ids[lag:] != word_ids[:-lag], True]
        )
        lengths = np.diff(boundaries) - 1 + lag
        for i in np.flatnonzero(lengths >= max(min_length, min_repeats * lag)):
            periods.setdefault((int(boundaries[i]), int(lengths[i])), lag)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def drop_repeated_words(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def run_finder(texts, min_length=24, min_repeats=3):
    words = np.array(sum(texts, []), np.int32)
    n_words = np.array([len(text) for text in texts], np.int64)
    return list(
        map(tuple, RunFinder(min_length, min_repeats).find(words, n_words).T.tolist())
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(PERIODIC_SEQUENCES, min_size=1, max_size=3),
    st.integers(1, 14),
    st.integers(3, 5),
)
def test_run_finder_matches_brute_force(texts, min_length, min_repeats):
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        (offset + start, length, period)
        for offset, text in zip(offsets, texts, strict=False)
        for start, length, period in brute_force_runs(text, min_length, min_repeats)
    ]
    assert run_finder(texts, min_length, min_repeats) == expected


def test_finds_overlapping_runs_in_fibonacci_word():
    prev_word, word = [0], [0, 1]
    while len(word) < 2_000:
        prev_word, word = word, word + prev_word
    assert len(run_finder([word])) > 100
    assert run_finder([word]) == brute_force_runs(word)


def test_segments_are_split_recursively():
    # The first split is on the rare word 9. That makes 8 rare in each half, and splitting on 8 makes 7 rare.
    words = np.array([7, 8, 7, *[1, 2] * 4, 7, 8, 9, 8, *[3] * 5])
    assert RunFinder(6, 3).stable_segments(
        words, np.array([len(words)])
    ).T.tolist() == [[3, 8]]


def test_non_repetitive_text_has_no_candidate_segments():
    words = np.unique(
        generate_text(random.Random(1), 50_000, 100_000).split(), return_inverse=True
    )[1]
    assert RunFinder(24, 3).stable_segments(words, np.array([len(words)])).size == 0


def test_finds_runs_when_splitting_does_not_converge():
    words = [word for i in range(2_000) for word in (i, i + 1, i + 2)]
    assert run_finder([words[:3_000] + [9_000] * 30 + words[3_000:]]) == [
        (3_000, 30, 1)
    ]


def test_very_long_runs_and_periods():
    assert run_finder([[5] * 300_000, list(range(70_000)) * 3]) == [
        (0, 300_000, 1),
        (300_000, 210_000, 70_000),
    ]


def test_runs_respect_thresholds_and_document_boundaries():
    assert run_finder([[1] * 23, [1] * 23, [*range(9)] * 2 + [*range(8)]]) == []
    assert run_finder([[1] * 24, [*range(9)] * 3]) == [(0, 24, 1), (24, 27, 9)]


def test_find_periodic_runs_matches_brute_force(spark):
    rng = random.Random(11)
    phrases = [
        generate_text(rng, n_words, 9) + rng.choice([" ", "\t\n"])
        for n_words in range(1, 60)
    ]
    periodic_rows = enumerate(
        f"{generate_text(rng, 40)}\n{phrase * rng.randint(2, 30)}é"
        for phrase in phrases
    )
    rows = [*periodic_rows, (60, "Go go " * 20), *make_edge_case_rows()]
    results = find_periodic_runs(documents(spark, rows)).collect()

    def build_expected_row(doc_id, text):
        runs = brute_force_runs(split_words(text))
        return (
            doc_id,
            text,
            len(split_words(text)),
            tuple(runs),
            tuple(drop_repeated_words(split_words(text), runs)),
        )

    actual = [
        (
            *row[:2],
            row.n_words,
            tuple(map(tuple, row.runs)),
            tuple(split_words(row.collapsed)),
        )
        for row in results
    ]
    assert to_multiset(actual) == to_multiset(build_expected_row(*row) for row in rows)
    assert all(row.collapsed == (row.text or "") for row in results if not row.runs)
    assert {row[name] for row in results for name in CLASHING_NAMES} == {"extra"}


def test_collapse_preserves_surrounding_whitespace(spark):
    docs = documents(spark, [(1, f" Title\n\n{'buy  now\t' * 12}\nEnd \n"), (2, None)])
    collapsed_df = collapse_periodic_runs(docs)
    assert collapsed_df.columns == docs.columns
    assert dict(row[:2] for row in collapsed_df.collect()) == {
        1: " Title\n\nbuy  now\t\nEnd \n",
        2: None,
    }


def test_empty_input_produces_no_runs(spark):
    assert find_periodic_runs(documents(spark, [])).collect() == []


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(ValueError, match="min_repeats"):
        find_periodic_runs(documents(spark, []), min_repeats=2)
