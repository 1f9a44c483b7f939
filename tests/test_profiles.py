from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from forecourt.listings import CONTINUOUS_FEATURES
from forecourt.operators.correlation import correlation_matrix
from forecourt.operators.distributions import histograms, normal_probability_plot
from forecourt.plans.exploration import (
    SKETCHED_QUANTILES,
    approx_column_profile,
    price_normal_qq,
)
from forecourt.plans.quality import approx_outlier_fences
from tests.support import read_pandas, collect_sorted_rows


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_is_close(values, estimate, probability):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_profile_is_within_error_bounds(spark, data_dir):
    train_pdf = read_pandas(data_dir, "train_listings")
    rows = approx_column_profile(spark, data_dir).collect()
    assert len(rows) == 29
    for row in rows:
        values = train_pdf[row.column_name].dropna()
        assert row.n_values == len(values)
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        if values.empty:
            assert (row.minimum, row.p50, row.maximum) == (None, None, None)
            continue
        assert (row.minimum, row.maximum) == (values.min(), values.max())
        for name, probability in SKETCHED_QUANTILES.items():
            assert_rank_is_close(values, row[name], probability)


def test_outlier_counts_are_exact_for_approx_fences(spark, data_dir):
    train_pdf = read_pandas(data_dir, "train_listings")
    score_pdf = read_pandas(data_dir, "score_listings")
    rows = approx_outlier_fences(spark, data_dir).collect()
    assert len(rows) == len(CONTINUOUS_FEATURES)
    for row in rows:
        values = train_pdf[row.column_name].dropna()
        if values.empty:
            assert tuple(row)[1:] == (0, None, None, None, None, 0, 0)
            continue
        assert_rank_is_close(values, row.q1, 0.25)
        assert_rank_is_close(values, row.q3, 0.75)
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        for pdf, n_outliers in (
            (train_pdf, row.train_outliers),
            (score_pdf, row.score_outliers),
        ):
            assert (
                n_outliers
                == (
                    ~pdf[row.column_name]
                    .dropna()
                    .between(row.lower_fence, row.upper_fence)
                ).sum()
            )


def test_price_qq_plot_matches_reference(spark, data_dir):
    prices = np.sort(read_pandas(data_dir, "train_listings")["price"].dropna())
    n = len(prices)
    positions = np.r_[
        1 - 0.5 ** (1 / n), (np.arange(2, n) - 0.3175) / (n + 0.365), 0.5 ** (1 / n)
    ]
    quantiles = [NormalDist().inv_cdf(position) for position in positions]
    fit_coefficients = np.broadcast_to(np.polyfit(quantiles, prices, 1), (n, 2))
    plot_pdf = price_normal_qq(spark, data_dir).toPandas().sort_values("place")
    expected = np.column_stack(
        [np.arange(1, n + 1), prices, positions, quantiles, fit_coefficients]
    )
    np.testing.assert_allclose(plot_pdf, expected, atol=1e-12)


def test_probability_plot_of_single_value_has_no_fit_line(spark):
    plot_df = normal_probability_plot(
        spark.createDataFrame([(1, 5), (2, None)], "id int, x int"), "x", "id"
    )
    assert collect_sorted_rows(plot_df) == [(1, 5, 0.5, 0.0, None, None)]


def test_correlation_handles_large_offsets_nulls_and_multiple_partitions(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.normal(size=(600, 3)) @ rng.normal(size=(3, 3)) + [1e9, 0, -5],
        columns=list("abc"),
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).assign(group=["x", "x", "y"] * 200)
    pdf["flat_beside_a"] = np.where(pdf["a"].isna(), rng.normal(size=600), 0.1)
    columns = [*"abc", "flat_beside_a"]
    df = spark.createDataFrame(pdf).replace(float("nan"), None).repartition(6)

    result = correlation_matrix(df, columns, "group").collect()
    assert len(result) == 2 * len(columns) ** 2
    for row in result:
        complete_pairs = (
            pdf.loc[pdf["group"] == row.group, [row.column_a, row.column_b]]
            .dropna()
            .to_numpy()
        )
        is_defined = {row.column_a, row.column_b} != {"a", "flat_beside_a"}
        assert row.n_pairs == len(complete_pairs)
        assert row.r == (
            pytest.approx(np.corrcoef(complete_pairs.T)[0, 1], abs=1e-6)
            if is_defined
            else None
        )


def test_histogram_edges(spark):
    df = spark.createDataFrame(
        [(0, 3, None), (5, 3, None), (10, 3, None)],
        "edges int, constant int, empty int",
    )
    assert collect_sorted_rows(
        histograms(df, {"edges": 2, "constant": 2, "empty": 2})
    ) == [
        ("constant", 0, 2.5, 3.0, 0),
        ("constant", 1, 3.0, 3.5, 3),
        ("edges", 0, 0.0, 5.0, 1),
        ("edges", 1, 5.0, 10.0, 2),
    ]
