"""Tests for job execution: column pruning, predicate pushdown, physical plan operators and task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from forecourt.cli import discover_jobs
from forecourt.operators.correlation import correlation_matrix
from forecourt.operators.imputation import compute_neighbour_fills
from forecourt.operators.lookup import with_group_aggregates
from forecourt.operators.quantiles import QUARTILES, exact_quantiles
from forecourt.operators.sampling import every_nth, with_exact_holdout
from tests.support import assert_same_rows, collect_sorted_rows

OPERATORS = {
    "totals": lambda df: with_group_aggregates(df, total=F.sum("x")),
    "quantiles": lambda df: exact_quantiles(df, "x", QUARTILES, ["dataset"]),
    "row numbers": lambda df: every_nth(df, 7, ["x", "id"]),
    "holdout": lambda df: with_exact_holdout(df, "id"),
    "correlations": lambda df: correlation_matrix(df, ["x", "y"]),
    "neighbours": lambda df: compute_neighbour_fills(df, ["x", "y"], "id"),
}


@pytest.fixture
def plan_of(spark, medium_dir, capsys):
    def explain(job):
        discover_jobs()[job](spark, medium_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("price_by_car_age", ["reg_date", "creat_date", "price"]),
        ("holdout_split", ["sale_id", "brand"]),
    ],
)
def test_unused_columns_are_pruned(plan_of, job, columns):
    (schema,) = set(re.findall(r"ReadSchema: struct<(.*)>", plan_of(job)))
    assert re.findall(r"(\w+):", schema) == columns


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("correlation_matrix", "LessThanOrEqual(power,300)"),
        ("most_extreme_power_listings", "GreaterThan(power,600)"),
    ],
)
def test_filters_are_pushed_down(plan_of, job, pushed):
    assert pushed in plan_of(job)


@pytest.mark.parametrize("job", ["outlier_cells", "holdout_split"])
def test_fitted_state_is_applied_without_shuffles_or_python_udfs(plan_of, job):
    assert not re.search(
        r"\bExchange|CartesianProduct|NestedLoop|Python|Window", plan_of(job)
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_task_retries_do_not_change_results(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("made-up failure for the test")

    df = spark.range(0, 600, 1, 3).selectExpr(
        "'train' AS dataset",
        "id",
        "double(hash(id) % 1000) AS x",
        "IF(id % 9 = 0, NULL, sin(id)) AS y",
    )
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    assert_same_rows(
        collect_sorted_rows(OPERATORS[operator](flaky_df)),
        collect_sorted_rows(OPERATORS[operator](df)),
    )
