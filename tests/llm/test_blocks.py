"""Tests for the stored blocks shared by several operators: shuffles, cleanup and fault tolerance."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from forecourt.llm.blocks import Blocks, plan_shards_per_hop
from forecourt.llm.kernels.messages import (
    COUNT_SERVICE,
    ShardService,
    answer_requests,
    pack_request,
    build_count_request,
    unpack_numbers,
)
from forecourt.llm.kernels.words import encode_words
from forecourt.llm.scratch import ScratchDirectory
from forecourt.runtime import shared_dir
from tests.llm.corpus import to_multiset, documents, generate_text
from tests.support import SimulatedJobFailure


@pytest.mark.parametrize("session", ["spark", "relaying_spark"])
def test_exchange_recovers_from_task_failures_and_does_not_shuffle_blocks(
    request, session
):
    spark = request.getfixturevalue(session)

    def fail_first_attempt(func):
        def wrapper(*args):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up failure for the test")
            return func(*args)

        return wrapper

    def build_request(block):
        _, words, hashes = block.arrays
        return build_count_request(
            np.sort(hashes), np.bincount(words)[np.argsort(hashes)]
        )

    def extract_counts(block):
        counts, is_chosen = block.answers[0].reshape(-1, 2).T
        return pa.table({"count": counts[is_chosen == 1]})

    rng = random.Random(1)
    rows = [(doc_id, generate_text(rng, 100)) for doc_id in range(60)]
    with ScratchDirectory(spark) as scratch:
        blocks = Blocks.cut(
            scratch,
            documents(spark, rows),
            fail_first_attempt(encode_words),
            3_000,
            doc_id=F.col("doc_id"),
        )
        replies = blocks.exchange(
            fail_first_attempt(build_request),
            ShardService(*map(fail_first_attempt, COUNT_SERVICE)),
        )
        counts_df = blocks.visit(
            fail_first_attempt(extract_counts), "count bigint", [replies]
        )
        assert (
            counts_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hash")
            == 1
        )
        assert to_multiset(counts_df.collect()) == to_multiset(
            zip(to_multiset(zip(" ".join(text for _, text in rows).split())).values())
        )


def test_relays_prevent_skew_from_hot_key_shared_by_all_blocks(relaying_spark):
    def with_size_limit(func):
        def wrapper(keys, values):
            if len(values) > 20:
                raise MemoryError(f"{len(values)} items met in one task")
            return func(keys, values)

        return wrapper

    def build_request(block):
        return build_count_request(
            np.array([7], np.uint64), np.array([len(block.tags)])
        )

    docs = documents(relaying_spark, [(doc_id, "x" * 90) for doc_id in range(60)])
    with ScratchDirectory(relaying_spark) as scratch:
        blocks = Blocks.cut(scratch, docs, encode_words, 100, doc_id=F.col("doc_id"))
        answers = unpack_numbers(
            blocks.exchange(
                build_request, ShardService(*map(with_size_limit, COUNT_SERVICE))
            ).toArrow()
        )
    assert to_multiset(answers.reshape(-1, 2).tolist()) == {(60, 0): 59, (60, 1): 1}


def test_shard_plan_minimizes_hops_and_balances_fan_out():
    assert [plan_shards_per_hop(n_shards, 100) for n_shards in (1, 100, 101)] == [
        [1],
        [100],
        [11, 121],
    ]
    assert plan_shards_per_hop(25_000_000, 8_192) == [5_000, 25_000_000]
    with pytest.raises(ValueError, match="at least 2"):
        plan_shards_per_hop(5, 1)


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    shared_path = Path(urlparse(shared_dir(spark)).path)
    dirs_before = set(shared_path.glob("scratch-*"))
    with pytest.raises(SimulatedJobFailure), ScratchDirectory(spark) as scratch:
        scratch.bucketed_table(spark.range(3), "id")
        raise SimulatedJobFailure
    assert set(shared_path.glob("scratch-*")) == dirs_before
    assert not spark.catalog.listTables()


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(0, 2**64 - 1),
        st.integers(-(2**63), 2**63 - 1) | st.integers(250, 260),
        min_size=1,
    )
)
def test_int64_values_round_trip_through_shards(values_by_hash):
    hashes, values = zip(*sorted(values_by_hash.items()), strict=True)
    rows = pack_request(
        0,
        build_count_request(np.array(hashes, np.uint64), np.array(values)),
        n_shards=5,
    )
    echo_service = COUNT_SERVICE._replace(answer=lambda _, payload: payload)
    assert unpack_numbers(answer_requests(rows, echo_service)).tolist() == list(values)
