import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.operators.quantiles import exact_quantiles

PROBABILITIES = {
    "least": 0.0,
    "p1": 0.01,
    "q1": 0.25,
    "median": 0.5,
    "p90": 0.9,
    "most": 1.0,
}


def assert_quantiles_match_numpy(spark, groups, **options):
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [("empty", None)]
    df = spark.createDataFrame(
        pd.DataFrame(rows, dtype=object), "key string, x double"
    ).repartition(5)
    actual = {
        row.key: row[1:]
        for row in exact_quantiles(df, "x", PROBABILITIES, ["key"], **options).collect()
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        expected = np.quantile(values, list(PROBABILITIES.values()))
        np.testing.assert_allclose(
            actual[key], expected, rtol=1e-14, atol=1e-15 * np.abs(values).max()
        )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
@pytest.mark.parametrize("sortable_rows", [1, 10_000])
def test_quantiles_of_edge_case_distributions(request, session, sortable_rows):
    rng = np.random.default_rng(0)
    groups = {
        "around zero": rng.normal(size=2_000),
        "long tail": rng.lognormal(0, 8, 1_001),
        "one heap": np.r_[np.full(1_000, 20.0), rng.random(500) * 30],
        "all but equal": 1 + rng.integers(0, 2**20, 1_500) * 2.0**-45,
        "signed zeros": [-0.0, 0.0, -0.0, 1.0],
        "single": [7.0],
        None: [1.0, 2.0, 2.0, 3.0, 9.0, 30.0],
    }
    assert_quantiles_match_numpy(
        request.getfixturevalue(session), groups, sortable_rows=sortable_rows
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=30),
        min_size=20,
        max_size=20,
    )
)
def test_quantiles_of_arbitrary_values(spark, groups):
    assert_quantiles_match_numpy(
        spark, {str(group_id): values for group_id, values in enumerate(groups)}
    )
