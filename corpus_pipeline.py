"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes a Spark session, the previous stage's output and the data directory.
All but the last preserve the input columns. Empty input produces empty output.
See each stage's operator for how it handles nulls and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallymill.llm import bpe, mixing, near_duplicates, quality, sanitization
from tallymill.llm.queries import SOURCE_WEIGHTS
from tallymill.llm.tables import read_corpus_table, store
from tallymill.sources.scratch import scratch_lease


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those without text."""
    return quality.filter_accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest document id per cluster."""
    return near_duplicates.deduplicate_documents(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and the terms that disclose them, then recompute ``n_chars``. No rows are dropped."""
    return sanitization.redact(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated rows keep their ``doc_id``."""
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    return bpe.encode(docs, bpe.read_ranks()).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each result is materialised as Parquet. A stage's scratch tables are deleted once the next has written its output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    release_input = None
    for _, stage in STAGES:
        with scratch_lease() as release:
            docs = store(stage(spark, docs, sf_dir))
        if release_input:
            release_input()
        release_input = release
    return docs
