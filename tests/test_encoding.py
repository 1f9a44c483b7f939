import pytest

from forecourt.operators.encoding import (
    GroupStatistics,
    TargetEncoding,
    Vocabulary,
    find_categories,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_group_statistics_fall_back_to_global_statistics(spark, store):
    train_df = spark.createDataFrame(
        [(1, 10), (1, 30), (2, 50)], "brand int, power int"
    )
    GroupStatistics.fit(train_df, "brand", {"power": "power"}).save(store)
    brands_df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "brand int")
    assert collect_sorted_rows(GroupStatistics.load(store).transform(brands_df)) == [
        (None, 30.0, 20.0),
        (1, 20.0, pytest.approx(14.142136)),
        (2, 50.0, 20.0),
        (3, 30.0, 20.0),
    ]


def test_saved_vocabulary_encodes_unseen_values_as_null(spark, store):
    df = spark.createDataFrame(
        enumerate(["0.0", "-", None, "1.0", "new"]), "id int, text string"
    )
    Vocabulary.fit(df.where("id < 4"), "text").save(store)
    assert collect_sorted_rows(Vocabulary.load(store).transform(df)) == [
        (0, 1),
        (1, 0),
        (2, 3),
        (3, 2),
        (4, None),
    ]


def test_find_categories_requires_cardinality_below_ten_before_truncation(spark):
    df = spark.range(200).selectExpr(
        "id", "id % 10 AS ten", "id % 9 / 2 - 1.5 AS nine", "double(NULL) AS empty"
    )
    assert find_categories(df, df.columns) == {"nine": [-1, 0, 1, 2]}


def test_target_encoding_uses_only_out_of_fold_rows(spark):
    train_rows = [
        (0, 0, "a", 10),
        (1, 1, "a", 40),
        (2, 1, "b", 70),
        (3, 0, None, 20),
        (4, 0, "b", None),
    ]
    unlabelled_rows = [(5, None, "a", None), (6, None, "new", None)]
    df = spark.createDataFrame(
        train_rows + unlabelled_rows, "id int, fold int, code string, y int"
    )
    encoded_df = TargetEncoding.fit(
        df.where("id < 5"), ["code"], "y", n_folds=2, smoothing=2
    ).transform(df)
    expected = [
        (55.0, 50.0),
        (15.0, 40 / 3),
        (15.0, 15.0),
        (55.0, 55.0),
        (55.0, 60.0),
        (35.0, 30.0),
        (35.0, 35.0),
    ]
    actual = collect_sorted_rows(encoded_df.select("id", "prior_y", "code_target"))
    assert_same_rows(
        actual, [(row_id, *values) for row_id, values in enumerate(expected)]
    )


def test_target_encoding_is_null_without_out_of_fold_rows(spark):
    df = spark.createDataFrame(
        [(0, 1, 5.0), (None, 1, None)], "fold int, code int, y double"
    )
    encoded_df = TargetEncoding.fit(
        df.dropna(), ["code"], "y", n_folds=2, smoothing=0
    ).transform(df)
    assert collect_sorted_rows(encoded_df.select("fold", "prior_y", "code_target")) == [
        (None, 5.0, 5.0),
        (0, None, None),
    ]
