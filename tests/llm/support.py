"""Test corpus builders and brute-force reference helpers."""

import random
import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tallymill.llm.tables import SCHEMAS

# Names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = [
    "row",
    "key",
    "node",
    "found",
    "measured",
    "kept",
    "size",
    "lot",
    "copies",
    "terms",
    "count",
    "a.b",
]

_DIGITS_AS_LETTERS = str.maketrans("0123456789", "aeioubdkmt")


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named corpus table's schema. Omitted columns are null."""
    schema = DataType.fromDDL(SCHEMAS[name])
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(2)


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Create a DataFrame with one document per text, numbered from 0 unless ``doc_id`` is given."""
    columns = {"doc_id": range(len(texts)), "text": texts, **columns}
    return table(
        spark,
        "documents",
        (dict(zip(columns, row)) for row in zip(*columns.values(), strict=True)),
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CLASHING_COLUMNS``, using the column name as its value."""
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(rows: Sequence) -> None:
    """Assert that ``rows`` is non-empty and every row retains the values from :func:`with_clashing_columns`."""
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: object, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate a seeded random sequence of synthetic words."""
    rng = random.Random(str(seed))
    return [
        f"w{rng.randrange(vocabulary)}".translate(_DIGITS_AS_LETTERS)
        for _ in range(n_words)
    ]


def find_component_roots(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
