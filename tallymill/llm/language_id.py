"""Language identification using multinomial naive Bayes over hashed character n-grams.

Text is lowercased and each run of non-letters is collapsed to a single space, so markup, numbers and
capitalization do not influence the prediction. The model is a matrix of languages by hash buckets,
so its size is independent of the corpus size.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tallymill.llm.arrays import to_numpy
from tallymill.llm.batches import map_texts, to_struct_array, iter_text_slices

UNDETERMINED = "und"

# Maximum number of model matrix entries: a 32 MB broadcast, or 128 languages at the default bucket count.
MAX_MODEL_CELLS = 2**23

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_likelihoods`` has one row per language and one column per hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_ngram: int
    bucket_bits: int


def train(
    docs: DataFrame,
    longest_ngram: int = 4,
    bucket_bits: int = 16,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full ``text`` of every row that has a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. Each task pre-aggregates its counts before the shuffle.
    """
    labeled_docs = docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}")).select(
        "text", "lang"
    )
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    doc_counts = dict(
        labeled_docs.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{bucket_bits} bucket bits leave room for {max_languages} languages; use fewer bits"
        )
    languages = sorted(doc_counts)
    broadcast_letters = docs.sparkSession.sparkContext.broadcast(_build_letter_table())

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for rows in iter_text_slices(texts):
                    for buckets, _ in hashed_ngrams(
                        texts[rows], broadcast_letters.value, longest_ngram, bucket_bits
                    ):
                        totals[language] += np.bincount(
                            buckets, minlength=2**bucket_bits + 1
                        )[:-1]
        for language, total in totals.items():
            nonzero_idx = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "cell": (languages.index(language) << bucket_bits) + nonzero_idx,
                    "n": total[nonzero_idx],
                }
            )

    cells = (
        labeled_docs.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((len(languages), 2**bucket_bits), smoothing)
    counts.ravel()[to_numpy(cells["cell"])] += to_numpy(cells["n"])
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        languages, log_priors, log_likelihoods, longest_ngram, bucket_bits
    )


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, the predicted language, and ``score``, its posterior probability.

    Only ``text`` is read. If it is null or has no letters, or the model has no languages, the prediction is
    ``und`` with a score of 0. Ties resolve to the first language in code point order.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (_build_letter_table(), model.log_likelihoods)
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    ngram_params = model.longest_ngram, model.bucket_bits

    def predict(texts: pa.Array) -> pa.StructArray:
        letter_table, log_likelihoods = broadcast_tables.value
        if not len(log_priors):
            return to_struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        log_joint = np.repeat(log_priors[:, None], len(texts), axis=1)
        for buckets, row_offsets in hashed_ngrams(texts, letter_table, *ngram_params):
            for scores, weights in zip(log_joint, log_likelihoods):
                scores += np.add.reduceat(
                    np.append(weights, 0.0).take(buckets), row_offsets
                )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = to_numpy(pc.match_substring_regex(texts, r"\pL"))
        label_idx = np.where(has_letter, log_joint.argmax(axis=0), len(log_priors))
        return to_struct_array(
            lang_pred=labels.take(label_idx), score=posterior * has_letter
        )

    prediction = map_texts(predict, "lang_pred string, score double", "text")
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def hashed_ngrams(
    texts: pa.Array, letter_table: np.ndarray, longest_ngram: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse text-by-bucket matrix for each n-gram length, as column indices and row offsets.

    N-grams that would cross into the previous text are assigned to a sentinel bucket after the last one.
    """
    padded = "".join(f" {text} " for text in to_numpy(texts))
    code_points = letter_table.take(np.frombuffer(padded.encode("utf-32-le"), "<u4"))
    lengths = to_numpy(pc.utf8_length(texts)) + 2
    padded_offsets = np.cumsum(lengths) - lengths

    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[padded_offsets] = True
    lengths = np.add.reduceat(keep_mask, padded_offsets, dtype=np.int64)
    code_points = code_points[keep_mask]
    row_offsets = np.cumsum(lengths) - lengths

    hashes = np.zeros(len(code_points), np.uint32)
    for lookback in range(longest_ngram):
        hashes = (np.roll(hashes ^ hashes >> 15, 1) + code_points) * _HASH_MULTIPLIER
        buckets = (hashes >> (32 - bucket_bits)).astype(np.intp)
        for position in range(lookback):
            buckets[row_offsets[lengths > position] + position] = 2**bucket_bits
        yield buckets, row_offsets


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in characters
    )
    return np.fromiter(normalized, np.uint32)
