"""Fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge-case documents.

    Covers nulls in every column, empty and very long texts, duplicate rows and IDs, and conflicting column names.
    """
    return documents(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed during a test."""
    df_class = type(spark.range(0))
    captured_plans = []
    checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return captured_plans
