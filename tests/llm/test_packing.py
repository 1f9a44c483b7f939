import os
import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm.kernels.bins import plan_bins
from forecourt.llm.kernels.tokens import TokenEncoder
from forecourt.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    interleave_sequences,
    pack_documents,
)
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_text


def read_tokenizer_definition(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return TokenEncoder(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


def count_bins(slots, capacity):
    """Count the bins used by (bin, offset, length) slots, asserting there are no gaps, overlaps or overflows."""
    bin_sizes = defaultdict(int)
    for bin_id, offset, length in sorted(slots):
        assert offset == bin_sizes[bin_id]
        bin_sizes[bin_id] += length
    assert max(bin_sizes.values(), default=0) <= capacity
    return len(bin_sizes)


def count_planned_bins(lengths, capacity, n_groups, max_small_length):
    plan = plan_bins(
        np.bincount(np.array(lengths, int), minlength=capacity + 1),
        n_groups,
        max_small_length,
    )
    items = [(placement, i) for placement in plan for i in range(placement.n_items)]
    expected_ranks = [
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    ]
    assert sorted((p.length, p.first_rank + i) for p, i in items) == sorted(
        expected_ranks
    )
    slots = [
        (p.first_bin + i // p.per_bin, p.offset + i % p.per_bin * p.length, p.length)
        for p, i in items
    ]
    return count_bins(slots, capacity)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_fit) if best_fit < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_every_token_is_packed_exactly_once(request, session):
    rng = random.Random(4)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(DEFAULT_TOKENIZER))
    rows = [
        (doc_id, generate_text(rng, rng.randrange(60))) for doc_id in range(400)
    ] + make_edge_case_rows()
    rows += [
        (500 + n_tokens, " a" * n_tokens) for n_tokens in (126, 127, 128, 255, 256)
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(range(len(token_ids), 0, -128)[::-1]):
            start = max(0, end - 128)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    np.array(token_ids[start:end], "<u4").tobytes(),
                )
            )

    packed_df = pack_documents(
        documents(request.getfixturevalue(session), rows), capacity=128
    )
    chunks = packed_df.collect()
    assert to_multiset((*row[:4], bytes(row.ids)) for row in chunks) == to_multiset(
        expected
    )
    n_sequences = count_bins(
        [(row.sequence_id, row.offset, row.length) for row in chunks], 128
    )
    assert n_sequences <= 1.01 * sum(row.length for row in chunks) / 128
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in chunks
    )


def test_interleaving_decorrelates_order_from_length(spark):
    length_sorted_df = spark.range(1_000).selectExpr(
        "id AS sequence_id", "id AS length"
    )
    sequence_ids, lengths = np.array(
        sorted(interleave_sequences(length_sorted_df).collect())
    ).T
    assert sequence_ids.tolist() == list(range(1_000))
    assert np.abs(lengths.reshape(20, 50).mean(axis=1) - 500).max() < 50
    assert (
        interleave_sequences(spark.range(10**12, 10**12 + 1).toDF("sequence_id"))
        .first()
        .sequence_id
        < 10**12
    )


def test_empty_input_produces_no_chunks(spark):
    assert pack_documents(documents(spark, [])).count() == 0


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 40), max_size=60),
    st.integers(1, 9),
    st.integers(1, 12),
    st.integers(0, 40),
)
def test_plan_is_always_a_valid_packing(lengths, n_copies, n_groups, max_small_length):
    assert (
        count_planned_bins(lengths * n_copies, 40, n_groups, max_small_length)
        <= len(lengths) * n_copies
    )


def test_plan_beats_best_fit_decreasing_on_its_worst_case():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1_200
    assert (
        count_planned_bins(lengths, 100, 20, 10),
        best_fit_decreasing(lengths, 100),
    ) == (900, 1_100)


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    counts = np.append(0, 10**7 * np.exp(-np.arange(2048) / 700)).astype(np.int64)
    plan = plan_bins(counts, 128, 512)
    n_bins = max(
        placement.first_bin + placement.n_items // placement.per_bin
        for placement in plan
    )
    assert len(plan) < 30_000
    assert n_bins < 1.005 * (counts @ np.arange(2049)) / 2048


@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from(["<|endoftext|>", "'s", "'LL", "  ", "\n\n", "\u00a0", "12"])
    ).map("".join)
)
def test_encoder_matches_tokenizers_library(encoders, text):
    encoder, tokenizer = encoders
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encodes_very_long_whitespace_run():
    assert (
        len(
            TokenEncoder(read_tokenizer_definition(DEFAULT_TOKENIZER)).encode(
                " " * 1_100_000 + "x"
            )
        )
        == 1_100_000
    )
