"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of
every order. The mixture weights are bucketed by the longest observed context and the log2 of its count.
They are fitted by expectation-maximisation on leave-one-out counts: each training document in turn is
removed from the counts and predicted from all the others.

Every n-gram in the corpus is counted, and the counts stay distributed. The texts are batched into *chunks*,
each of which exchanges the local counts of its distinct n-grams for global totals through ``count_exchange``.
This limits skew: even a very frequent word costs one entry per chunk, and those entries are tree-aggregated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from tallymill.llm import count_exchange, interpolation
from tallymill.llm.arrays import (
    compress_integers,
    find_run_starts,
    mix64,
    to_numpy,
    decompress_integers,
)
from tallymill.llm.batches import flat_map_text_batches
from tallymill.llm.tables import store
from tallymill.llm.words import hash_strings, split_words
from tallymill.operators.merging import union_all
from tallymill.session import get_shuffle_partitions

CHUNK_BYTES = 4 * 2**20
TOKENS_PER_SHARD = 2**20

# Fan-in of the tree aggregation. One level handles up to 32 GB of text, and two handle up to 256 TB.
CHUNKS_PER_TASK = 2**13

# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.5

_SCORES = "trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class _TrainingStats:
    """Document count, token count and vocabulary size of the training set."""

    documents: int
    tokens: int
    vocabulary: int


def score_documents(
    docs: DataFrame, train_on: Column, order: int = 3, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Train on the rows where ``train_on`` is true, and score the full ``text`` of every row.

    A text is tokenized into ASCII-lowercased words plus one end token; a null text is treated as empty.
    Tokens and n-grams are identified by 63-bit hashes. Duplicate rows are all counted and all returned.
    If there are no training rows, every text has probability 1. The output columns are:

    - ``doc_id``, and ``trained``, whether the row is in the training set;
    - ``n_tokens``; ``n_known``, the in-vocabulary token count; and ``train_tokens``, the training token count;
    - ``base_score``, the log10 probability under a smoothed unigram baseline;
    - ``score``, the log10 probability under the interpolated model, and its ``perplexity`` per token.
    """
    if not 1 <= order <= interpolation.MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {interpolation.MAX_ORDER}")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    flagged_docs = docs.select("text", "doc_id", coalesce(train_on, lit(False)))
    chunk_schema = f"ids array<{id_type}>, trained array<boolean>, lengths array<long>, hashes binary, codes binary"
    chunks = flat_map_text_batches(
        flagged_docs, _encode_chunk, chunk_schema, chunk_bytes
    )
    chunks = store(chunks.withColumn("sender", monotonically_increasing_id()))

    total_tokens, train_docs, train_tokens = (
        chunks.select(inline(arrays_zip("trained", "lengths")))
        .agg(
            F.sum("lengths"),
            count_if("trained"),
            F.sum(when(col("trained"), col("lengths"))),
        )
        .first()
    )
    replies = list(_count_across_chunks(chunks, order, total_tokens or 0))
    training = _TrainingStats(
        train_docs,
        train_tokens or 0,
        replies[0].agg(F.sum("n_different")).first()[0] or 0,
    )

    cogrouped = chunks.groupBy("sender").cogroup(union_all(replies).groupBy("sender"))
    events = cogrouped.applyInArrow(
        partial(_held_out_events, training), interpolation.EVENT_SCHEMA
    )
    weights = interpolation.learn_weights(store(events), order)
    scores = cogrouped.applyInArrow(
        partial(_score_chunk, training, weights), f"doc_id {id_type}, {_SCORES}"
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _encode_chunk(texts: pa.Array, ids: pa.Array, trained: pa.Array) -> Iterator[dict]:
    """Dictionary-encode the texts into one row. Code 0 is the end token, a newline so that no word can equal it."""
    words = split_words(pc.ascii_lower(texts))
    yield {
        "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
        "trained": [to_numpy(trained)],
        "lengths": [words.lengths + 1],
        "hashes": [
            compress_integers(
                np.append(
                    hash_strings(pa.array(["\n"])), hash_strings(words.vocabulary)
                )
            )
        ],
        "codes": [compress_integers(np.insert(words.codes + 1, words.bounds[1:], 0))],
    }


class _TokenChunk:
    """A decoded chunk, holding the concatenated tokens of its documents."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.ids = row["ids"][0].values
        self.trained = to_numpy(row["trained"][0].values)
        self.lengths = to_numpy(row["lengths"][0].values)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.tokens = decompress_integers(row["hashes"][0].as_py())[
            decompress_integers(row["codes"][0].as_py()).view(np.int64)
        ]

    def per_token(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, self.lengths)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, length: int) -> np.ndarray:
        """Hash the n-gram ending at each token, padding at document starts and clearing the lowest bit."""
        hashes = self.tokens
        for _ in range(1, length):
            hashes = mix64(self.previous(hashes, 0)) + self.tokens
        return hashes & ~np.uint64(1)

    def totals(self, replies: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the training count and chunk-local id of the n-gram ending at each token."""
        for length in range(1, pc.max(replies["length"]).as_py() + 1):
            ngram_ids = np.unique(self.ngrams(length), return_inverse=True)[1]
            yield count_exchange.read_totals(
                replies.filter(pc.equal(replies["length"], length))
            )[ngram_ids], ngram_ids

    def own_counts(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        sorted_keys = np.sort(ngram_ids << 32 | np.arange(len(ngram_ids)))
        positions = sorted_keys & 0xFFFFFFFF
        run_starts = find_run_starts(
            sorted_keys
            - positions
            + self.per_token(np.arange(len(self.lengths)))[positions]
        )
        run_lengths = np.diff(run_starts, append=len(positions))
        counts = np.empty_like(positions)
        counts[positions] = np.repeat(run_lengths, run_lengths)
        return counts

    def contexts(
        self, counts: list[np.ndarray], documents: int, token_totals: np.ndarray
    ) -> list[np.ndarray]:
        """For each order, return the count of each token's context, the (n-1)-gram that precedes it."""
        return [
            self.per_token(token_totals),
            *(self.previous(lower_order, documents) for lower_order in counts[:-1]),
        ]


def _count_across_chunks(
    chunks: DataFrame, order: int, n_tokens: int
) -> Iterator[DataFrame]:
    """For each n-gram ``length``, yield replies with the global training counts of each chunk's distinct n-grams."""
    n_shards = max(
        get_shuffle_partitions(chunks.sparkSession), n_tokens // TOKENS_PER_SHARD
    )
    shard_bits = count_exchange.get_shard_bits(min(n_shards, CHUNKS_PER_TASK))
    n_chunks = chunks.count()
    for length in range(1, order + 1):
        packets = chunks.mapInArrow(
            partial(_count_ngrams, length, shard_bits), count_exchange.PACKET_SCHEMA
        )
        replies = count_exchange.exchange_counts(
            packets, n_chunks, shard_bits, CHUNKS_PER_TASK
        )
        yield replies.withColumn("length", lit(length))


def _count_ngrams(
    length: int, shard_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        chunk = _TokenChunk(row)
        # The lowest bit flags occurrences in training documents.
        flagged_hashes = np.sort(chunk.ngrams(length) | chunk.per_token(chunk.trained))
        run_starts = find_run_starts(flagged_hashes >> 1)
        hashes = flagged_hashes[run_starts] >> 1
        counts = np.add.reduceat(flagged_hashes & 1, run_starts)
        yield from count_exchange.to_packets(
            row["sender"][0].as_py(), hashes, counts, shard_bits
        ).to_batches()


def _held_out_events(
    training: _TrainingStats, row: pa.Table, replies: pa.Table
) -> pa.Table:
    """Summarize each order's leave-one-document-out probability estimates for the training tokens."""
    chunk = _TokenChunk(row)
    counts = [
        totals - chunk.own_counts(ngram_ids)
        for totals, ngram_ids in chunk.totals(replies)
    ]
    contexts = chunk.contexts(
        counts, training.documents - 1, training.tokens - chunk.lengths
    )
    train_mask = chunk.per_token(chunk.trained)
    counts, contexts = (
        [values[train_mask] for values in by_order] for by_order in (counts, contexts)
    )
    return interpolation.summarize_events(
        *interpolation.estimate_probabilities(counts, contexts, training.vocabulary)
    )


def _score_chunk(
    training: _TrainingStats, weights: np.ndarray, row: pa.Table, replies: pa.Table
) -> pa.Table:
    chunk = _TokenChunk(row)
    counts = [totals for totals, _ in chunk.totals(replies)]
    train_tokens = np.full(len(chunk.lengths), training.tokens)
    contexts = chunk.contexts(counts, training.documents, train_tokens)
    interpolated = interpolation.interpolate(
        *interpolation.estimate_probabilities(counts, contexts, training.vocabulary),
        weights,
    )
    baseline = (counts[0] + BASELINE_SMOOTHING) / (
        training.tokens + BASELINE_SMOOTHING * (training.vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": chunk.ids,
            "trained": chunk.trained,
            "n_tokens": chunk.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, chunk.starts, dtype=np.int64),
            "train_tokens": train_tokens,
            "base_score": np.add.reduceat(np.log10(baseline), chunk.starts),
            "score": np.add.reduceat(np.log10(interpolated), chunk.starts),
        }
    )
