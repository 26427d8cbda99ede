"""Lossless reading and writing of CSV files with a header row.

Quotes inside a quoted field are escaped by doubling. An unquoted empty field is null and ``""`` is an
empty string. Whitespace is preserved, and backslashes are treated literally.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# ``charToEscapeQuoteEscaping`` defaults to NUL, which would drop NUL characters adjacent to a quote.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, output_dir: str, separator: str = ",") -> None:
    """Write one CSV file per task to ``output_dir``, which must not already exist."""
    df.write.options(
        **_CSV_OPTIONS,
        sep=separator,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(output_dir)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files, matching columns by position and skipping headers. Fail fast on malformed lines.

    Set ``line_end`` only if quoted values may contain line breaks. It enables multiline mode, in which
    files are not splittable and each is read by a single task.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        sep=separator,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
        enableDateTimeParsingFallback=False,
        # Use a null sentinel that never occurs in the data; otherwise Spark also reads "" as null.
        nullValue=uuid4().hex,
    )
    if line_end:
        reader = reader.options(multiLine=True, lineSep=line_end)
    return reader.csv(path)
