import os
from pathlib import Path

import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from forecourt.operators.lookup import BROADCAST_SETTING, Lookup
from forecourt.runtime import CHECKPOINT_SETTING, session_builder
from forecourt.sources.store import Store
from tests.made_up import write_edge_case_tables

# Limit memory use, since the whole suite shares one session. By default Spark retains every Python worker it
# starts, plus the plans and metrics of the last 1,000 queries.
BOUNDED_MEMORY_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.python.factory.idleWorkerMaxPoolSize": "8",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
    "spark.cleaner.periodicGC.interval": "1min",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that retries failed tasks, as a cluster would."""
    session = (
        session_builder("forecourt tests")
        .master(f"local[{min(os.cpu_count(), 8)},2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=BOUNDED_MEMORY_CONF)
        .config(CHECKPOINT_SETTING, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session with broadcast joins disabled, so that every join shuffles as it would on large data."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out"))


@pytest.fixture
def grown_trees(monkeypatch):
    """Spy on ``DecisionTreeRegressor.fit`` and return a list that records the estimator for each call."""
    estimators = []

    def fit_spy(estimator, df, original_fit=DecisionTreeRegressor.fit):
        estimators.append(estimator)
        return original_fit(estimator, df)

    monkeypatch.setattr(DecisionTreeRegressor, "fit", fit_spy)
    return estimators


@pytest.fixture
def looked_up(monkeypatch):
    """Spy on ``Lookup.attach`` and return a list that records the input row count for each call."""
    row_counts = []

    def attach_spy(lookup, df, *args, original_attach=Lookup.attach, **kwargs):
        row_counts.append(df.count())
        return original_attach(lookup, df, *args, **kwargs)

    monkeypatch.setattr(Lookup, "attach", attach_spy)
    return row_counts
