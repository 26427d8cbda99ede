"""Prepare training data: filter, deduplicate, score, sanitise, mix and tokenise a corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tallymill.llm import (
    bpe,
    embedding_duplicates,
    html_extraction,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    quality,
    sanitization,
    toxicity,
)
from tallymill.llm.identifiers import KINDS
from tallymill.llm.tables import read_corpus_table

# Mixing weights, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and results under the base and current policies."""
    metrics = quality.apply_policy(
        quality.build_quality_metrics(read_corpus_table(spark, data_dir, "documents"))
    )
    results = metrics.withColumn(
        "base_failed", ~quality.BASE_POLICY.accepts(col("failure_bits"))
    )
    lead_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *lead_cols, *(name for name in results.columns if name not in lead_cols)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(1, of=3)
    )
    model = language_id.train(docs.filter(~col("held_out")))
    return language_id.detect_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.cluster_documents(
        docs, near_duplicates.MinHashConfig(threshold)
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model, holding out a fifth from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = language_model.score_documents(docs, ~_is_in_fold(1, of=5), order)
    return scores.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster, and flag the one to keep in each cluster."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_duplicates.cluster_embeddings(
        vectors, embedding_duplicates.ForestConfig(threshold)
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    volume: float = 1.5,
    max_copies: int = 2,
) -> DataFrame:
    """Sample a weighted source mix, returning each document's sampled word count and its source's target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sampled = mixing.draw(
        docs,
        mixing.assign_cyclic_weights(docs, weights),
        mixing.MixConfig(volume, max_copies),
    )
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return sampled.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels for a quarter of the documents are held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = _is_in_fold(2, of=4)
    scored = toxicity.score(
        docs, toxicity.learn_lexicon(docs, labels.filter(~held_out))
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_clauses"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of its PII spans, and all PII and disclosing-term spans."""
    annotated = sanitization.sanitize(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return annotated.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"),
        bpe.read_ranks(rank_file),
        round_trip=True,
    )
    ids = array_join(col("token_ids").cast("array<string>"), ",")
    digests = sha2(ids, 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing menus, adverts, comments and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = html_extraction.with_main_text(
        pages, html_extraction.train_classifier(pages)
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to this fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
