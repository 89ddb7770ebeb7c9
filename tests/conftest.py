"""Shared Spark session and input table fixtures."""

import os
from pathlib import Path

import pytest

from mapstrata.session import build_session
from mapstrata.sinks.store import Store
from tests.awkward import EdgeCaseGenerator, write_tables
from tests.brute_force.tables import SourceTables


@pytest.fixture(scope="session")
def spark():
    # A time zone far from UTC, with a half-hour offset, exposes results that depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the generated sample dataset of realistic tables."""
    return SourceTables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return SourceTables(
        write_tables(
            tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator(1).tables()
        )
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return SourceTables(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def losses(spark, store, monkeypatch):
    """Simulate executor loss by dropping all shuffle output and cached blocks after every checkpoint and write.

    Return a list with one entry per injected failure.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    injected_failures = []

    def with_executor_loss(func):
        def wrapper(*args):
            result = func(*args)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            injected_failures.append(func)
            return result

        return wrapper

    df_class = type(spark.range(0))
    monkeypatch.setattr(df_class, "checkpoint", with_executor_loss(df_class.checkpoint))
    monkeypatch.setattr(
        store.files, "publish_text", with_executor_loss(store.files.publish_text)
    )
    return injected_failures
