import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.operators import lookup
from forecourt.operators.lookup import (
    SALT_BUCKET,
    Lookup,
    null_safe_join,
    salt_skewed_keys,
    with_group_aggregates,
)
from forecourt.operators.ranking import number_rows, with_running_stats, top_rows
from forecourt.runtime import is_plain_scan
from tests.support import sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def scores():
    rng = np.random.default_rng(0)
    return pd.DataFrame(
        {
            "id": rng.permutation(900),
            "group": np.where(rng.random(900) < 0.6, 7, rng.integers(0, 40, 900)),
            "score": rng.integers(0, 300, 900),
        }
    )


def create_skewed_df(spark):
    """Create a 3,000-row DataFrame in which a third of the keys are 0 and another third are null."""
    return spark.range(3_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def test_numbers_rows_across_range_partitions(shuffling_spark, scores):
    numbered_df, n_rows = number_rows(
        shuffling_spark.createDataFrame(scores), [F.desc("score"), "id"], start=0
    )
    expected = scores.sort_values(["score", "id"], ascending=[False, True])["id"]
    assert n_rows == len(scores)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df.select("place", "id")) == list(
        enumerate(expected)
    )


def test_number_rows_handles_empty_input(spark):
    numbered_df, n_rows = number_rows(spark.range(0), ["id"])
    assert (numbered_df.collect(), n_rows) == ([], 0)


def test_running_stats_handle_group_spanning_partitions(shuffling_spark, scores):
    result_df = with_running_stats(
        shuffling_spark.createDataFrame(scores),
        ["group"],
        ["id"],
        "number",
        {"least": "score"},
    )
    sorted_pdf = scores.sort_values("id")
    groups = sorted_pdf.groupby("group")
    expected = zip(
        sorted_pdf["id"], groups.cumcount() + 1, groups["score"].cummin(), strict=True
    )
    assert collect_sorted_rows(result_df.select("id", "number", "least")) == sort_rows(
        expected
    )


def test_top_rows_applies_partial_limit_before_shuffle(spark, scores, capsys):
    top_df = top_rows(spark.createDataFrame(scores), ["score", "id"], 3, ["group"])
    assert {row.id for row in top_df.collect()} == set(
        scores.sort_values(["score", "id"]).groupby("group").head(3)["id"]
    )
    top_df.explain()
    assert "3, Partial" in capsys.readouterr().out


def test_salting_spreads_skewed_keys_and_preserves_join_result(spark):
    skewed_df = create_skewed_df(spark)
    lookup_df = spark.range(100).selectExpr("id AS key", "id * 2 AS twice")
    salted_df, replicated_df = salt_skewed_keys(
        skewed_df, lookup_df, ["key"], 100, F.xxhash64("id")
    )
    assert (
        salted_df.groupBy("key", SALT_BUCKET).count().agg(F.max("count")).first()[0]
        < 150
    )
    assert replicated_df.count() == 100 + 9
    assert collect_sorted_rows(
        null_safe_join(salted_df, replicated_df, ["key", SALT_BUCKET]).drop(SALT_BUCKET)
    ) == collect_sorted_rows(null_safe_join(skewed_df, lookup_df, ["key"]))


def test_salting_does_not_limit_number_of_skewed_keys(spark):
    df = spark.range(24_000).selectExpr("id % 12000 AS key")
    lookup_df = spark.range(12_000).toDF("key")
    assert salt_skewed_keys(df, lookup_df, ["key"], 1, F.lit(0))[1].count() == 24_000


def test_stream_join_with_large_lookup_is_salted(shuffling_spark):
    stream_df = shuffling_spark.readStream.format("rate").load()
    joined_df = Lookup.of(shuffling_spark.range(2).toDF("value"), ["value"]).attach(
        stream_df
    )
    assert SALT_BUCKET in joined_df._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize(
    ("session", "is_broadcast"), [("spark", True), ("shuffling_spark", False)]
)
def test_lookup_is_broadcast_only_within_threshold(
    request, capsys, session, is_broadcast
):
    spark = request.getfixturevalue(session)
    joined_df = Lookup.of(
        spark.range(2).selectExpr("id AS key", "'known' AS note"), ["key"]
    ).attach(create_skewed_df(spark))
    assert collect_sorted_rows(joined_df.groupBy("note").count()) == [
        (None, 1_999),
        ("known", 1_001),
    ]
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize("rows_per_lane", [100, 1_000_000])
def test_chained_large_lookups_compute_input_once(
    shuffling_spark, monkeypatch, rows_per_lane
):
    monkeypatch.setattr(lookup, "JOIN_ROWS_PER_LANE", rows_per_lane)
    n_computed = shuffling_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(batch.num_rows)
            yield batch

    df = create_skewed_df(shuffling_spark).mapInArrow(
        count_rows, "id bigint, key bigint"
    )
    for name in ("first", "second"):
        df = Lookup.of(
            shuffling_spark.range(2).selectExpr("id AS key", f"id AS {name}"), ["key"]
        ).attach(df)
    assert collect_sorted_rows(df.groupBy("first", "second").count()) == [
        (None, None, 1_999),
        (0, 0, 1_000),
        (1, 1, 1),
    ]
    assert n_computed.value == 3_000
    assert (SALT_BUCKET in df._jdf.queryExecution().analyzed().toString()) == (
        rows_per_lane == 100
    )


def test_only_row_wise_plans_count_as_plain_scans(spark):
    df = create_skewed_df(spark)
    assert is_plain_scan(
        df.union(df).where("id > 3").select(F.explode(F.array("id", "key")))
    )
    assert not any(
        map(
            is_plain_scan,
            [df.distinct(), df.union(df.limit(3)), df.join(df, "id").select("id")],
        )
    )


def test_lookup_size_estimate_includes_string_lengths(spark):
    assert (
        Lookup.of(
            spark.range(10).selectExpr("id", "repeat('x', 5000) AS note"), ["id"]
        ).n_bytes
        > 50_000
    )


def test_grouped_and_global_aggregates(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 4)], "key string, x bigint")
    assert collect_sorted_rows(
        with_group_aggregates(df, ["key"], total=F.sum("x"))
    ) == [(None, 4, 4), ("a", 1, 3), ("a", 2, 3)]
    assert collect_sorted_rows(with_group_aggregates(df, total=F.sum("x"))) == [
        (None, 4, 7),
        ("a", 1, 7),
        ("a", 2, 7),
    ]
