"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.jobs import read_documents
from forecourt.llm.kernels.patterns import Span, find_pattern_spans
from forecourt.llm.kernels.spans import WINDOW, reconcile_spans, tag_texts
from forecourt.llm.kernels.tagger import Network
from forecourt.llm.personal_data import (
    MIN_MARGIN,
    Tagger,
    find_personal_data,
    generate_weak_labels,
)
from forecourt.runtime import small_table
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_matches(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(digits[::-2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    return Tagger.fit(
        generate_weak_labels(read_documents(spark, medium_dir).where("doc_id % 3 != 0"))
    )


@pytest.fixture(scope="module")
def held_out(spark, medium_dir):
    return [
        row.text
        for row in read_documents(spark, medium_dir).where("doc_id % 3 = 0").collect()
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+-( \n1é😀",
                "a@b.c",
                "1.2.",
                "0255",
                "256",
                "4111111111111111",
                "+1 555 0100",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    text = "".join(parts)
    assert sorted(find_pattern_spans(text)) == sorted(reference_matches(text))


def test_patterns_take_linear_time_on_long_runs():
    assert (
        find_pattern_spans(
            "a" * 10**6 + "@ " + "1" * 10**6 + " " + "0" * 10**4 + ".1.1.1"
        )[0].kind
        == "ip"
    )


def test_tagger_precision_and_recall_on_held_out_documents(tagger, held_out):
    spans_per_doc = tag_texts(tagger.network, tagger.kinds, held_out, MIN_MARGIN)
    predicted = {
        (doc_index, span)
        for doc_index, spans in enumerate(spans_per_doc)
        for span in spans
    }
    expected = {
        (doc_index, span)
        for doc_index, text in enumerate(held_out)
        for span in find_pattern_spans(text)
    }
    assert len(expected) > 10
    assert len(predicted & expected) >= 0.9 * max(len(expected), len(predicted))


def test_tagger_detects_nonstandard_formats_across_window_boundaries(
    spark, tagger, held_out
):
    text = next(
        text
        for text in held_out
        if len(text) > 3 * WINDOW and re.fullmatch(r"[^\d@|#]+", text)
    )
    replacements = {
        "(212) 555-0187": "[PHONE]",
        "jo.doe(at)example.org": "[EMAIL]",
        "4111.1111.1111.1111": "[CARD]",
    }
    replacements |= {
        non_pii: non_pii for non_pii in ("4111 1111 1111 1112", "2024-05-17")
    }
    cases = list(
        product(
            [space.end() for space in re.finditer(" ", text[: 2 * WINDOW])],
            replacements,
        )
    )
    rows = [
        (doc_id, f"{text[:pos]}{value} {text[pos:]}")
        for doc_id, (pos, value) in enumerate(cases)
    ]
    masked = {
        row.doc_id: row.masked
        for row in find_personal_data(documents(spark, rows), tagger).collect()
    }
    expected = [
        (value, f"{text[:pos]}{replacements[value]} {text[pos:]}")
        for pos, value in cases
    ]
    error_counts = Counter(
        value
        for doc_id, (value, expected_text) in enumerate(expected)
        if masked[doc_id] != expected_text
    )
    assert max(error_counts.values(), default=0) <= 0.1 * len(cases) / len(replacements)


def test_reloaded_tagger_handles_edge_case_rows(spark, tagger, store):
    rows = [
        (doc_id, text and re.sub("[0-9]", "e", text))
        for doc_id, text in make_edge_case_rows()
    ]
    tagger.save(store)
    result_df = find_personal_data(
        documents(spark, [*rows, (1, "😀 to a@b.example or 10.0.0.1")]),
        Tagger.load(store),
    )
    spans = (("email", 5, 16, True), ("ip", 20, 28, True))
    expected = [
        *((doc_id, (), text or "") for doc_id, text in rows),
        (1, spans, "😀 to [EMAIL] or [IP]"),
    ]
    assert to_multiset(
        (row.doc_id, tuple(map(tuple, row.spans)), row.masked)
        for row in result_df.collect()
    ) == to_multiset(expected)


def test_training_and_inference_handle_empty_input(spark):
    docs = documents(spark, [])
    assert (
        find_personal_data(
            docs, Tagger.fit(generate_weak_labels(docs), n_steps=3)
        ).count()
        == 0
    )


def test_invalid_labels_are_ignored(spark):
    invalid_spans = [
        None,
        ("name", 0, 1),
        ("ip", -1, 1),
        ("ip", 1, 1),
        ("ip", 1, 99),
        ("ip", None, 1),
    ]
    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    invalid_df, unlabelled_df = (
        small_table(spark, [("abc", spans), (None, None)], schema)
        for spans in (invalid_spans, [])
    )
    assert np.array_equal(
        Tagger.fit(invalid_df, n_steps=3).network.gates,
        Tagger.fit(unlabelled_df, n_steps=3).network.gates,
    )


def test_reconcile_spans_merges_overlaps_and_resolves_conflicts_by_weight():
    weighted_spans = [
        (Span("card", 0, 12), 5),
        (Span("card", 8, 19), 30),
        (Span("phone", 15, 30), 35),
        (Span("ip", 25, 40), 10),
    ]
    assert reconcile_spans(weighted_spans) == [Span("card", 0, 19), Span("ip", 25, 40)]


@pytest.fixture
def tiny_network():
    rng = np.random.default_rng(0)
    return Network(
        *(
            weights + rng.normal(0, 0.5, weights.shape)
            for weights in Network.random(3, 2, 3, rng)
        )
    )


def test_gradients_match_finite_differences(tiny_network):
    rng = np.random.default_rng(1)
    symbols, tags = rng.integers(3, size=(2, 6, 4))
    loss, gradients = tiny_network.loss_and_gradients(symbols, tags)
    for name, gradient in gradients._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = tiny_network._replace(**{name: getattr(tiny_network, name) + delta})
        assert perturbed.loss_and_gradients(symbols, tags)[0] - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_viterbi_finds_most_likely_tag_sequence(tiny_network):
    symbols = np.array([[0], [5], [2], [9], [1]])
    paths = [np.array(path)[:, None] for path in product(range(3), repeat=5)]
    losses = np.array(
        [tiny_network.loss_and_gradients(symbols, path)[0] for path in paths]
    )
    assert np.exp(-losses).sum() == pytest.approx(1)
    assert np.array_equal(tiny_network.decode(symbols)[1], paths[losses.argmin()])
