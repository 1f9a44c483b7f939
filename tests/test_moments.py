"""Tests for mergeable moments and the incremental column profile built on them."""

from dataclasses import astuple
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.operators.moments import Moments, StoredProfile
from forecourt.plans.exploration import incremental_column_profile
from forecourt.sources.store import Store
from forecourt.sources.tables import table_path
from tests.made_up import listing, write_table
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    read_pandas,
    collect_sorted_rows,
)

# Maps a subset of the profile statistics to their pandas aggregation names.
PANDAS_AGGREGATIONS = dict(
    n_values="count",
    mean="mean",
    std="std",
    minimum="min",
    skew="skew",
    excess_kurtosis="kurt",
)


def moments_of(cells):
    values = np.array([cell for cell in cells if cell is not None], float)
    if not len(values):
        return Moments(len(cells))
    central_sums = (((values - values.mean()) ** order).sum() for order in (2, 3, 4))
    return Moments(
        len(cells),
        len(values),
        values.mean(),
        *central_sums,
        values.min(),
        values.max(),
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.none() | st.integers(-20, 20), max_size=6), max_size=5),
    st.sampled_from([0, 20_240_101]),
)
def test_merged_moments_match_moments_of_combined_values(batches, offset):
    batches = [
        [None if value is None else value + offset for value in batch]
        for batch in batches
    ]
    merged = sum(map(moments_of, batches), Moments())
    assert astuple(merged) == pytest.approx(
        astuple(moments_of(sum(batches, []))), abs=1e-2 if offset else 1e-9
    )


def test_stored_profile_adds_batches_idempotently(spark, store):
    def make_batch(*values):
        return spark.createDataFrame(
            [(value, 5) for value in values], "x double, constant int"
        )

    columns = ["x", "constant"]
    for batch_id, df in [
        ("empty", make_batch()),
        ("one", make_batch(1.0, None)),
        ("more", make_batch(2.0, 3.0, 10.0)),
    ]:
        StoredProfile(store, columns).add(batch_id, df)
    StoredProfile(store, columns).add(
        "one", spark.range(1).selectExpr("raise_error('must not be read') AS x")
    )

    history_df = (
        StoredProfile(store, columns)
        .history()
        .select("delivery", "column_name", "n_missing", *PANDAS_AGGREGATIONS)
    )
    _, *stats = pd.Series([1.0, 2.0, 3.0, 10.0]).agg(list(PANDAS_AGGREGATIONS.values()))
    expected = [
        *(("empty", column, 0, 0, None, None, None, None, None) for column in columns),
        *[
            ("one", "x", 1, 1, 1.0, None, 1.0, None, None),
            ("one", "constant", 0, 2, 5.0, 0.0, 5.0, None, None),
        ],
        *[
            ("more", "x", 1, 4, *stats),
            ("more", "constant", 0, 5, 5.0, 0.0, 5.0, 0.0, 0.0),
        ],
    ]
    assert_same_rows(collect_sorted_rows(history_df), expected)
    with pytest.raises(ValueError, match="other columns"):
        StoredProfile(store, ["x"])


def test_latest_profile_matches_full_recompute_after_restart(
    spark, small_dir, store, monkeypatch
):
    def fail_on_fourth_batch(self, name, record, original_write=Store.write_record):
        if name.endswith("4"):
            raise SimulatedJobFailure
        original_write(self, name, record)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Store, "write_record", fail_on_fourth_batch)
        incremental_column_profile(spark, small_dir, store.root)
    history_pdf = incremental_column_profile(spark, small_dir, store.root).toPandas()
    latest_pdf = history_pdf[
        history_pdf["sale_month"] == history_pdf["sale_month"].max()
    ].set_index("column_name")
    train_pdf = read_pandas(small_dir, "train_listings")[latest_pdf.index]
    assert (latest_pdf["n_rows"] == len(train_pdf)).all() and len(latest_pdf) == 29
    np.testing.assert_allclose(
        latest_pdf[list(PANDAS_AGGREGATIONS)],
        train_pdf.agg(list(PANDAS_AGGREGATIONS.values())).T,
        rtol=1e-7,
        atol=1e-9,
    )


def test_new_month_is_added_without_rereading_processed_months(spark, tmp_path, store):
    def write_batch(date, powers):
        path = Path(table_path(tmp_path, "train_listings"), f"{date}.parquet")
        write_table(
            path,
            "train_listings",
            [listing(power, creat_date=date, power=power) for power in powers],
        )
        return path

    initial_paths = [
        write_batch(None, [10]),
        write_batch(2024_01_15, [20, 30]),
        write_batch(2024_03_15, [40]),
    ]
    incremental_column_profile(spark, str(tmp_path), store.root)
    for path in initial_paths:
        # Deliberately corrupt the data pages so the rows are unreadable, leaving the Parquet footer intact.
        content = path.read_bytes()
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        path.write_bytes(b"PAR1".ljust(len(content) - len(footer), b"\xff") + footer)
    write_batch(2024_02_15, [400])

    power_profile_df = incremental_column_profile(
        spark, str(tmp_path), store.root
    ).where("column_name = 'power'")
    expected = [
        (0, 1, 10.0),
        (2024_01, 3, 20.0),
        (2024_02, 5, 100.0),
        (2024_03, 4, 25.0),
    ]
    assert (
        collect_sorted_rows(power_profile_df.select("sale_month", "n_rows", "mean"))
        == expected
    )
