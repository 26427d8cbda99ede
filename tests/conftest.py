"""Shared test fixtures."""

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tallymill.sources.store import TableStore
from tests.awkward import generate_edge_case_tables
from tests.support import assert_plan_scales, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # This time zone skips from 00:00 to 01:00 when DST starts, which must not affect any result.
        .config("spark.sql.session.timeZone", "America/Santiago")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def checked_writes(monkeypatch):
    """Apply the same query plan scalability checks to intermediate writes as to final results."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_plan_scales(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
