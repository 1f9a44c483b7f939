import pytest
from pyspark.sql import functions as F

from forecourt.llm import tiles
from forecourt.runtime import small_table
from tests.llm.corpus import to_multiset


def make_numbered_rows(counts_by_key):
    return [(key, i) for key, count in counts_by_key.items() for i in range(count)]


def run_tiled_join(spark, left_rows, right_rows):
    input_dfs = small_table(spark, left_rows, "key string, a int"), small_table(
        spark, right_rows, "key string, b int"
    )
    return tiles.join_in_tiles(*input_dfs, ["key"])


@pytest.mark.parametrize("rows_per_tile", [5, 1_000])
def test_tiled_join_matches_inner_join(spark, monkeypatch, rows_per_tile):
    monkeypatch.setattr(tiles, "ROWS_PER_TILE", rows_per_tile)
    left_rows = [
        *make_numbered_rows(
            {"both": 30, "left": 20, "right": 1, "lone": 20, "rare": 2, None: 9}
        ),
        ("both", 0),
    ]
    right_rows = make_numbered_rows(
        {"both": 17, "left": 2, "right": 20, "other": 20, "rare": 2, None: 9}
    )
    expected = [
        (left_key, a, b)
        for left_key, a in left_rows
        for right_key, b in right_rows
        if left_key == right_key and left_key is not None
    ]
    assert to_multiset(
        run_tiled_join(spark, left_rows, right_rows).collect()
    ) == to_multiset(expected)


def test_skewed_join_key_is_spread_across_partitions(shuffling_spark, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_TILE", 10)
    rows = make_numbered_rows({"hot": 100})
    joined_df = run_tiled_join(shuffling_spark, rows, rows)
    partition_sizes = to_multiset(joined_df.select(F.spark_partition_id()).collect())
    assert sum(partition_sizes.values()) == 10_000
    assert max(partition_sizes.values()) < 3_000
