"""Load the three star schema tables from CSV. Each load is a full refresh."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
)

from tallymill.operators.merging import union_all
from tallymill.operators.profiling import column_profile
from tallymill.sources.catalog import create_namespace, publish_table
from tallymill.sources.csv_files import read_csv, write_csv
from tallymill.sources.csv_lines import parse_lines, read_lines
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.store import TableStore

STAR_TABLES = ("dim_customers", "dim_products", "fact_sales")
LINE_ID_COLUMNS = ["line_id", "file_name", "line_no"]

# Maximum length of every string column, in code points.
MAX_TEXT_LENGTH = 50


class MalformedLineError(ValueError):
    """Raised when a line fails validation during a strict load."""


def read_export(
    spark: SparkSession, csv_dir: str, line_end: str | None = None
) -> DataFrame:
    """Read a directory of CSV files as raw lines, each tagged with its target table.

    A file maps to the table whose name prefixes the file name or one of its subdirectories, as in
    ``fact_sales.csv``, ``gold.fact_sales_2.csv`` or ``fact_sales/june.csv``. Lines from other files are invalid.
    """
    return read_lines(spark, csv_dir, line_end).withColumn(
        "target_table", _table_from_file_name()
    )


def _table_from_file_name() -> Column:
    return regexp_extract("file_name", f"(?:^|[/.])({'|'.join(STAR_TABLES)})", 1)


def parse_export(export: DataFrame, table: str) -> DataFrame:
    """Parse one table's export lines into typed columns, skipping headers. Invalid lines get a ``reason``."""
    lines = export.filter((col("target_table") == table) & (col("line_no") != 1))
    return parse_lines(
        lines.drop("target_table"), "line_text", SCHEMAS[table], MAX_TEXT_LENGTH
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed.filter(isnull("reason"))


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the location, rejection reason and raw text of each invalid line."""
    return parsed.filter(isnotnull("reason")).select(
        *LINE_ID_COLUMNS, "reason", "column_name", "line_text"
    )


def split_export(export: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the valid rows per table and all rejected lines, including those with an unknown target table."""
    parsed = {table: parse_export(export, table) for table in STAR_TABLES}
    unmatched = export.filter(
        ~col("target_table").isin(*STAR_TABLES) & (col("line_no") != 1)
    ).withColumns({"reason": lit("table"), "column_name": lit(None).cast("string")})
    tables = {
        table: filter_valid_lines(lines).select(*SCHEMAS[table].names)
        for table, lines in parsed.items()
    }
    return tables, union_all(
        bad_lines(lines) for lines in [*parsed.values(), unmatched]
    )


def load_export(
    export: DataFrame, store: TableStore, namespace: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Atomically overwrite all three tables with the valid lines and quarantine the rest in ``rejected_lines``.

    With ``strict``, any invalid line fails the load after the quarantine table is written. No shuffle is needed.
    Lines are parsed once for their target table and once for the quarantine table to avoid staging a copy.
    """
    tables, rejected = split_export(export)
    if not strict:
        tables["rejected_lines"] = rejected
    elif (
        error := store.write("rejected_lines", rejected)
        .orderBy("file_name", "line_no")
        .first()
    ):
        raise MalformedLineError(
            f"{error.file_name}, line {error.line_no}: {error.reason} {error.column_name or ''}".strip()
        )
    store.write_together(tables)
    return publish_star_schema(store, namespace)


def summarize_load(store: TableStore) -> DataFrame:
    """Summarize a file load per table: row, distinct key and rejected line counts, and the first rejected line."""
    summaries = []
    for table in STAR_TABLES:
        keys = store.read(table).select(col(SCHEMAS[table].names[0]).alias("key"))
        rejected = store.read("rejected_lines").filter(_table_from_file_name() == table)
        combined = union_all(
            [keys, rejected.select(struct("file_name", "line_no").alias("bad"))],
            pad=True,
        )
        summaries.append(
            combined.agg(
                lit(table).alias("table_name"),
                count_if(isnull("bad")).alias("row_count"),
                count_distinct("key").alias("distinct_keys"),
                count("bad").alias("bad_lines"),
                F.min("bad")["file_name"].alias("first_bad_file"),
                F.min("bad")["line_no"].alias("first_bad_line"),
            )
        )
    return union_all(summaries)


def publish_star_schema(store: TableStore, namespace: str) -> dict[str, DataFrame]:
    """Point the namespace's three catalog tables at the store's current data, creating them if needed."""
    create_namespace(store.spark, namespace, store.root)
    return {
        table: publish_table(
            store.spark, f"{namespace}.{table}", SCHEMAS[table], store.location(table)
        )
        for table in STAR_TABLES
    }


def write_csv_files(tables: Mapping[str, DataFrame], csv_dir: str) -> None:
    """Write each table as CSV files to a subdirectory named after it."""
    for table, df in tables.items():
        write_csv(df, f"{csv_dir}/{table}")


def load_files(
    csv_dir: str, store: TableStore, line_end: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite each table from the CSV files in its subdirectory. A malformed line leaves all tables unchanged."""
    return store.write_together(
        {
            table: read_csv(
                store.spark, f"{csv_dir}/{table}", SCHEMAS[table], line_end=line_end
            )
            for table in STAR_TABLES
        }
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute column statistics for every table, for reconciling a load with its source."""
    return union_all(
        column_profile(df).select(lit(table).alias("table_name"), "*")
        for table, df in tables.items()
    )
