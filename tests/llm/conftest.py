"""Fixtures for the corpus operator tests."""

import re

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture(autouse=True)
def checked_writes(monkeypatch):
    """Capture the physical plan of every Parquet write. Python UDFs are allowed, but cross joins are not."""
    original_write = DataFrameWriter.parquet
    plans = []

    def check_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        assert not re.search("CartesianProduct|NestedLoopJoin", plans[-1]), plans[-1]
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    return plans
