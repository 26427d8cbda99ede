"""Register tables and reports in the session catalog so they can be queried with SQL."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.sources.scratch import (
    resolve_hadoop_path,
    literal_path,
    new_scratch_path,
)


def quote_identifier(name: str) -> str:
    """Validate a simple or qualified identifier and quote it for use in SQL."""
    if not re.fullmatch(r"\w+(\.\w+)*", name):
        raise ValueError(f"not a valid catalog name: {name!r}")
    return ".".join(f"`{part}`" for part in name.split("."))


def parquet_relation(path: str) -> str:
    """Return a SQL relation that reads the Parquet files present at ``path`` at query time."""
    return "parquet.`" + path.replace("`", "``") + "`"


def _location_literal(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location as a SQL string literal.

    The catalog would resolve a relative path against its warehouse directory.
    """
    filesystem, path = resolve_hadoop_path(spark, location)
    return (
        "'"
        + filesystem.makeQualified(path)
        .toString()
        .replace("\\", "\\\\")
        .replace("'", "\\'")
        + "'"
    )


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(namespace)} LOCATION {_location_literal(spark, location)}"
    )


def publish_table(
    spark: SparkSession, table: str, schema: StructType, location: str
) -> DataFrame:
    """Register ``table`` as an external Parquet table at ``location``, or update its location if it exists.

    The location changes in a single catalog update, so queries see either the old data or the new.
    """
    name = quote_identifier(table)
    location_sql = _location_literal(spark, literal_path(location))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet LOCATION {location_sql}"
    )
    if spark.table(name).schema.simpleString() != schema.simpleString():
        raise ValueError(f"{table} already exists with other columns")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {location_sql}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def create_like(df: DataFrame, table: str, location: str) -> DataFrame:
    """Create an empty table with the schema of ``df``. The location must not already exist."""
    df.limit(0).write.parquet(location)
    return publish_table(df.sparkSession, table, df.schema, location)


def insert_rows(df: DataFrame, table: str) -> DataFrame:
    """Append rows to a table, matching the columns by position, and return the table."""
    df.write.insertInto(quote_identifier(table))
    return df.sparkSession.table(quote_identifier(table))


def create_empty_clone(df: DataFrame, namespace: str, table: str) -> DataFrame:
    """Create an empty catalog table with the schema of ``df`` in a new staging directory."""
    staging_dir = new_scratch_path(df.sparkSession, "staging")
    create_namespace(df.sparkSession, namespace, staging_dir)
    return create_like(df, f"{namespace}.{table}", f"{staging_dir}/{table}")


def create_staging_copy(df: DataFrame, namespace: str, table: str) -> DataFrame:
    """Copy ``df`` into a staging table that can be modified without affecting the source."""
    create_empty_clone(df, namespace, table)
    return insert_rows(df, f"{namespace}.{table}")


def publish_view(spark: SparkSession, view: str, query: str) -> DataFrame:
    """Create or replace a view whose query is re-evaluated on every read.

    A qualified name creates a permanent view; an unqualified name creates a session-scoped temporary view.
    """
    view_type = "VIEW" if "." in view else "TEMPORARY VIEW"
    spark.sql(f"CREATE OR REPLACE {view_type} {quote_identifier(view)} AS {query}")
    return spark.table(quote_identifier(view))
