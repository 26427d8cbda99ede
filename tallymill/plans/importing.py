"""CSV ingestion into a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from tallymill.operators.ranking import with_row_number
from tallymill.sources.csv_files import read_csv
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.scratch import resolve_hadoop_path
from tallymill.sources.tables import read_table, table_path

LOAD_ORDER_COLUMN = "source_row"

# Supported line endings for multiline CSV files, where quoted values may contain line breaks.
LINE_SEPARATORS = {"lf": "\n", "crlf": "\r\n"}


def import_csv(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files: str,
    separator: str = ",",
    multi_line: str | None = None,
) -> DataFrame:
    """Import CSV files with a header row as an input table in ``data_dir``, and return the table.

    The files must contain the schema's columns in order, except ``source_row``, which is generated by
    numbering rows across the files in path order. For multiline values, set ``multi_line`` to the line
    ending: ``lf`` or ``crlf``. The import fails if a record is malformed or the table already exists.
    """
    if table not in SCHEMAS:
        raise ValueError(
            f"{table} is not one of the input tables: {', '.join(SCHEMAS)}"
        )
    if multi_line and multi_line not in LINE_SEPARATORS:
        raise ValueError(
            f"lines end in {' or '.join(LINE_SEPARATORS)}, not in {multi_line}"
        )
    table_schema = SCHEMAS[table]
    csv_schema = StructType(
        [field for field in table_schema if field.name != LOAD_ORDER_COLUMN]
    )
    df = read_csv(spark, files, csv_schema, separator, LINE_SEPARATORS.get(multi_line))
    if LOAD_ORDER_COLUMN in table_schema.names:
        sort_key = struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        df = with_row_number(
            df.withColumn("place_in_files", sort_key),
            ["place_in_files"],
            LOAD_ORDER_COLUMN,
        )
    target_path = table_path(data_dir, table)
    # A failed import leaves an empty directory behind, which must not block a retry.
    mode = "append" if _is_empty_folder(spark, target_path) else "errorifexists"
    df.select(*table_schema.names).write.mode(mode).parquet(target_path)
    return read_table(spark, data_dir, table)


def _is_empty_folder(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path) and len(filesystem.listStatus(path)) == 0
