"""Parse CSV files line by line into typed columns, with a rejection reason for each invalid line.

Spark's CSV reader silently accepts stray quotes and padded numbers and cannot report which field failed,
so fields are extracted and validated with SQL functions instead.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallymill.sources.scratch import resolve_hadoop_path, literal_path, materialize

# Matches one field and its trailing comma, anchored at the end of the previous match. A field is either
# fully quoted with inner quotes doubled, or contains no quotes.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def read_lines(
    spark: SparkSession, input_dir: str, line_sep: str | None = None
) -> DataFrame:
    """Read all files under ``input_dir`` as ``line_text``, with a relative ``file_name`` and 1-based ``line_no``.

    ``line_id`` is unique and increases within a file. Any standard line ending is accepted unless ``line_sep`` is set.
    Large files are read as parallel splits, and line numbers are contiguous across those splits.
    """
    filesystem, path = resolve_hadoop_path(spark, input_dir)
    prefix = filesystem.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    encoded_path = regexp_replace("_metadata.file_path", "^[^:]*:(//[^/]*)?", "")
    file_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    lines = materialize(
        spark.read.text(
            literal_path(input_dir), lineSep=line_sep, recursiveFileLookup=True
        ).select(
            monotonically_increasing_id().alias("line_id"),
            substr(file_path, lit(len(prefix) + 1)).alias("file_name"),
            col("_metadata.file_block_start").alias("piece"),
            col("value").alias("line_text"),
        )
    )
    splits = lines.groupBy("file_name", "piece").agg(
        count("*").alias("size"), F.max("line_id").alias("last_id")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("piece"))
    offsets = materialize(
        splits.select(
            "file_name", "piece", (last_line_no - col("last_id")).alias("shift")
        )
    )
    line_no = (col("line_id") + col("shift")).alias("line_no")
    return lines.join(offsets, ["file_name", "piece"]).select(
        "line_id", "file_name", line_no, "line_text"
    )


def parse_lines(
    lines: DataFrame, text_col: str, schema: StructType, max_length: int
) -> DataFrame:
    """Parse ``text_col`` as CSV and append the ``schema`` columns, plus ``reason`` and ``column_name``.

    ``reason`` is null for a valid line. Otherwise it is ``quoting``, ``field_count`` or, for the
    first invalid field, ``integer``, ``date`` or ``length``; ``column_name`` then identifies
    that field. An unquoted empty field is parsed as null and is always valid.
    """
    names = schema.fieldNames()
    conversions = [
        _cast_field_sql(field, f"_text_{field.name}", max_length) for field in schema
    ]

    fields = lines.selectExpr(
        "*",
        f"""if(contains({text_col}, '"'), regexp_extract_all({text_col} || ',', r'{_FIELD_PATTERN}'), split({text_col}, ','))
            AS _fields""",
    )
    unquoted = fields.selectExpr(
        *lines.columns,
        f"""CASE WHEN array_join(_fields, ',') <> {text_col} THEN 'quoting'
                 WHEN size(_fields) <> {len(names)} THEN 'field_count' END AS _shape""",
        *(
            f"{_unquote_sql(f'get(_fields, {index})')} AS _text_{name}"
            for index, name in enumerate(names)
        ),
    )
    typed = unquoted.selectExpr(
        "*", *(f"{value} AS {name}" for name, (value, _) in zip(names, conversions))
    )

    def first_error_sql(labels: list[str]) -> str:
        branches = (
            f"WHEN _text_{name} IS NOT NULL AND {name} IS NULL THEN '{label}'"
            for name, label in zip(names, labels)
        )
        return f"CASE {' '.join(branches)} END"

    # Wrapping the row in a generator blocks predicate pushdown. A filter on ``reason`` pushed below
    # the parsing step would re-parse the line for every field reference.
    return typed.selectExpr(
        *lines.columns,
        f"""inline(array(struct(
                {", ".join(names)},
                coalesce(_shape, {first_error_sql([reason for _, reason in conversions])}) AS reason,
                if(_shape IS NULL, {first_error_sql(names)}, NULL) AS column_name)))""",
    )


def _unquote_sql(field: str) -> str:
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), nullif({field}, ''))"""


def _cast_field_sql(
    field: StructField, text_col: str, max_length: int
) -> tuple[str, str]:
    """Return the SQL expression that casts the field (null if invalid) and the corresponding rejection reason."""
    cast = f"try_cast({text_col} AS {field.dataType.simpleString()})"
    if isinstance(field.dataType, IntegralType):
        return f"if({text_col} RLIKE r'{_INTEGER_PATTERN}', {cast}, NULL)", "integer"
    if isinstance(field.dataType, DateType):
        return f"if({text_col} RLIKE r'{_ISO_DATE_PATTERN}', {cast}, NULL)", "date"
    if isinstance(field.dataType, StringType):
        return f"if(length({text_col}) <= {max_length}, {text_col}, NULL)", "length"
    raise TypeError(f"cannot read {field.name} as {field.dataType.simpleString()}")
