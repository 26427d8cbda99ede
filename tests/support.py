"""Helpers for building small tables and comparing results."""

import math
import os
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.sources.schemas import SCHEMAS

SPARK_ERRORS = (PySparkException, Py4JJavaError)
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}

# Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like very large ones.
NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame with an input table's schema. See :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in the data directory."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{data_dir}/{table_name}.parquet')"
        )
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset for order-insensitive comparison."""
    return Counter(collect_tuples(df))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB's, ignoring row order and floating-point error."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(sql)
        columns = [
            (name, str(data_type).lower()) for name, data_type, *_ in cursor.description
        ]
        expected = cursor.fetchall()
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(data_type, data_type))
        for name, data_type in columns
    ]

    actual = collect_multiset(df)
    unexpected = sorted((actual - Counter(expected)).elements(), key=_sort_key)
    missing = sorted((Counter(expected) - actual).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def assert_plan_scales(df: DataFrame) -> None:
    """Assert that the physical plan has no cross joins, Python UDFs or unaggregated single-partition shuffles."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    ), plan
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "Aggregate" in exchange_child, plan


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return value == wanted


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
