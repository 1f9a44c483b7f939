import pytest

from forecourt.operators.imputation import apply_fills, compute_neighbour_fills
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("weighted", "expected"), [(False, [25.0, 25.0]), (True, [17.5, 10.0])]
)
def test_missing_values_are_imputed_from_training_rows_only(spark, weighted, expected):
    train_rows = [("train", 1, 1, 10.0), ("train", 2, 3, 40.0), ("train", 3, 8, 100.0)]
    score_rows = [
        ("score", 1, 0, None),
        ("score", 2, 1, None),
        ("score", 3, None, None),
        ("score", 4, 0, -1.0),
    ]
    df = spark.createDataFrame(
        train_rows + score_rows, "dataset string, id bigint, x int, y double"
    )
    imputed_df = apply_fills(
        df,
        compute_neighbour_fills(df, ["x", "y"], "id", k=2, weighted=weighted),
        ["x", "y"],
        "id",
    )
    expected_imputed_rows = [
        ("score", 1, 0.0, expected[0]),
        ("score", 2, 1.0, expected[1]),
        ("score", 3, 4.0, 50.0),
    ]
    assert_same_rows(
        collect_sorted_rows(imputed_df),
        [*train_rows, *expected_imputed_rows, score_rows[3]],
    )
