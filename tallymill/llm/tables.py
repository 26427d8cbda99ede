"""Helpers for reading corpus tables and working with intermediate tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, sha2, struct, substring, unhex

from tallymill.operators.merging import split_by_bloom_filter
from tallymill.operators.skew import fits_broadcast, skew_safe_join
from tallymill.sources.scratch import store as store
from tallymill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, including any columns beyond those in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, table))


def text_digest(text_col: str = "text") -> Column:
    """Return a 16-byte hash of the text for use as a join key. Null is treated as an empty string."""
    return unhex(substring(sha2(coalesce(text_col, lit("")), 256), 1, 32))


def to_keyed_rows(df: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside its ``key`` to avoid column name collisions."""
    return df.select(struct("*").alias("row"), key.alias("key"))


def left_join_lookup(df: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """The :func:`keyed_rows` with the other columns of ``findings``, a stored table with one row per ``key``.

    They are null for rows without a finding. Those are usually most rows, and they are not shuffled.
    """
    keyed = to_keyed_rows(df, key)
    if fits_broadcast(lookup):
        return keyed.join(lookup, "key", "left")
    unmatched, candidates = split_by_bloom_filter(keyed, lookup.select("key"))
    return skew_safe_join(candidates, lookup, ["key"], "left").unionByName(
        unmatched, allowMissingColumns=True
    )
