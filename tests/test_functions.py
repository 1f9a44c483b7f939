import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.functions import arithmetic, dates, normal, statistics
from forecourt.functions.columns import double_literal, apply_sql_template


def evaluate_columns(spark, rows, schema, *columns):
    return [
        tuple(row)
        for row in spark.createDataFrame(rows, schema).select(*columns).collect()
    ]


def test_date_parts_are_extracted_without_validation(spark):
    rows = [(20_070_009,), (20_240_231,), (1_999_123,), (None,)]
    date_parts = evaluate_columns(
        spark,
        rows,
        "d bigint",
        dates.year_of("d"),
        dates.month_of("d"),
        dates.day_of("d"),
    )
    assert date_parts == [
        (2007, 0, 9),
        (2024, 2, 31),
        (1999, 12, 3),
        (None, None, None),
    ]


def test_age_ignores_days(spark):
    age_exprs = dates.calendar_years_between("a", "b"), dates.calendar_months_between(
        "a", "b"
    )
    assert evaluate_columns(
        spark, [(20_070_009, 20_160_315)], "a bigint, b bigint", *age_exprs
    ) == [(9, 111)]


def test_unknown_month_maps_to_quarter_zero(spark):
    quarters = evaluate_columns(
        spark, [(0,), (1,), (3,), (4,), (12,)], "m bigint", dates.month_to_quarter("m")
    )
    assert quarters == [(0,), (1,), (1,), (2,), (4,)]


def test_clipping_preserves_nulls_and_bounds_are_inclusive(spark):
    rows = [(-5,), (0,), (600,), (601,), (None,)]
    result = evaluate_columns(
        spark,
        rows,
        "x bigint",
        arithmetic.clipped("x", 0, 600),
        arithmetic.is_out_of_bounds("x", 0, 600),
    )
    assert result == [(0, True), (0, False), (600, False), (600, True), (None, False)]


def test_ratios_handle_zero_denominators_and_nulls(spark):
    rows = [(100, 0.0), (100, -1.0), (None, 4.0)]
    ratios = arithmetic.smoothed_ratio("a", "b"), arithmetic.safe_ratio("a", "b")
    assert evaluate_columns(spark, rows, "a bigint, b double", *ratios) == [
        (100.0, 0.0),
        (None, -100.0),
        (None, 0.0),
    ]


@pytest.mark.parametrize("bits", [8, 24, 40])
def test_round_to_bits_preserves_order_and_magnitude(spark, bits):
    rng = np.random.default_rng(bits)
    samples = rng.normal(size=500) * 10.0 ** rng.integers(-300, 300, 500)
    values = np.sort(
        [
            *samples,
            *(1 + rng.random(500) / 100),
            0.0,
            5e-324,
            1e280,
            math.nextafter(1e280, 0),
            1.7e308,
        ]
    )
    rounded = np.ravel(
        evaluate_columns(
            spark,
            values[:, None].tolist(),
            "x double",
            arithmetic.round_to_bits("x", bits),
        )
    )
    assert (rounded[1:] >= rounded[:-1]).all()
    np.testing.assert_allclose(rounded, values, rtol=2.0**-bits)
    assert all((math.frexp(x)[0] * 2**bits).is_integer() for x in rounded)


def test_sample_statistics(spark):
    aggregates = (
        statistics.sample_std,
        statistics.population_std,
        statistics.sample_skewness,
        statistics.excess_kurtosis,
    )
    (stats,) = evaluate_columns(
        spark,
        [(x,) for x in (1, 2, 2, 3, 9, 30, None)],
        "x bigint",
        *(f("x") for f in aggregates),
    )
    assert stats == pytest.approx((11.232394, 10.253726, 2.130562, 4.589009))


@pytest.mark.parametrize(
    ("n", "expected"),
    [(1, (None, None, None)), (3, (0.0, 0.0, None)), (49, (0.0, 0.0, 0.0))],
)
def test_constant_column_statistics_are_exactly_zero_when_defined(spark, n, expected):
    aggregates = (
        statistics.sample_std,
        statistics.sample_skewness,
        statistics.excess_kurtosis,
    )
    assert evaluate_columns(
        spark, [(0.1,)] * n, "x double", *(f("x") for f in aggregates)
    ) == [expected]


def test_pearson_uses_pairwise_complete_rows(spark):
    rows = [(1, 2, 7), (2, None, 9), (3, 7, 7), (None, 1, 7), (5, 4, 7)]
    correlations = statistics.pearson("a", "b"), statistics.pearson("b", "c")
    assert evaluate_columns(spark, rows, "a int, b int, c int", *correlations) == [
        (pytest.approx(0.397360, abs=1e-6), None)
    ]


def test_normal_quantile_in_centre_and_tails(spark):
    probabilities = [1e-15, 1e-12, 1e-6, 0.01, 0.075, 0.3, 0.5, 0.9, 0.999, 1 - 1e-13]
    df = spark.createDataFrame([(p,) for p in probabilities], "p double").withColumn(
        "depth", normal.tail_depth("p")
    )
    quantiles = [
        row[0] for row in df.select(normal.normal_quantile("p", "depth")).collect()
    ]
    assert quantiles == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-13
    )


def test_sql_helpers_escape_identifiers_and_preserve_double_precision(spark):
    df = spark.createDataFrame([(1,)], ["odd `name`.x"])
    row = df.select(
        *apply_sql_template("{0} + 1", df.columns), F.expr(double_literal(-1 / 3e20))
    ).first()
    assert tuple(row) == (2, -1 / 3e20)
