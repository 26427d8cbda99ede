"""Readers for input tables, each stored as a ``<table>.parquet`` file or directory under a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different data type."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_checked_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like :func:`read_table`, but fail fast on a schema mismatch instead of reading missing columns as null."""
    actual_types = dict(spark.read.parquet(table_path(data_dir, table)).dtypes)
    df = read_table(spark, data_dir, table)
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in df.dtypes
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
    return df


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a streaming file source with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, "{" + table + "}"))
