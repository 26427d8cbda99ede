"""Rule-based quality filtering: scan each text once, then evaluate policies on its failure bitmask.

The metrics table stores each document's metrics and one bit per failed rule. Applying another
policy or running a rule ablation only scans that table and never rereads the text.

Rows are evaluated independently, so duplicate rows get the same result and empty input gives empty
output. A null text has no words and fails ``too_short``.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallymill.llm.arrays import count_pairs, mix64
from tallymill.llm.batches import map_texts, to_struct_array
from tallymill.llm.tables import store
from tallymill.llm.words import Words, split_lines, split_words

REPEAT_WINDOW = 8

METRICS = {
    "n_words": "words, which lie between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of eight that occurs more than once",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_stutter_words": "words that equal the word before them",
    "n_top_word": "occurrences of the most frequent word",
    "n_broken_words": "words with a control or replacement character",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# Failure condition for each rule. Append only: a rule's position is its bit index in stored metrics tables.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "stutter": "100 * n_stutter_words > 30 * n_words",
    "broken_encoding": "100 * n_broken_words > 5 * n_words",
    "dominant_word": "100 * n_top_word > 25 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
}


def rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerance`` of the ``warnings``."""

    version: int
    fatal: int
    warnings: int = 0
    tolerance: int = 0

    def accepts(self, failure_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        n_warnings = bit_count(failure_bits.bitwiseAND(self.warnings))
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (
            n_warnings <= self.tolerance
        )


BASE_POLICY = QualityPolicy(
    version=1, fatal=rule_mask("too_short", "repeated_passages")
)
CURRENT_POLICY = QualityPolicy(
    version=2,
    fatal=BASE_POLICY.fatal
    | rule_mask("symbols", "few_letters", "shouting", "stutter", "broken_encoding"),
    warnings=rule_mask(
        "dominant_word", "odd_word_length", "repeated_lines", "bullet_list", "teasers"
    ),
    tolerance=1,
)


def build_quality_metrics(docs: DataFrame) -> DataFrame:
    """Materialise a table of each row's ``doc_id``, ``METRICS`` and ``failure_bits``."""
    return store(_evaluate_rules(docs, col("doc_id")))


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the metrics table."""
    return metrics.withColumns(
        {
            "kept": policy.accepts(col("failure_bits")),
            "policy_version": lit(policy.version),
        }
    )


def filter_accepted(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the accepted rows with all their columns. Rules are evaluated inline to avoid a shuffle."""
    metrics = _evaluate_rules(docs, struct("*").alias("row"))
    return apply_policy(metrics, policy).filter("kept").select("row.*")


def ablate_rules(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """For each ``rule``, count the failing documents, and the documents and words regained by disabling it."""
    masks = array(
        *(
            struct(lit(rule).alias("rule"), lit(rule_mask(rule)).alias("mask"))
            for rule in RULES
        )
    )
    bits, mask = col("failure_bits"), col("mask")
    is_regained = policy.accepts(bits.bitwiseAND(bitwise_not(mask))) & ~policy.accepts(
        bits
    )
    return (
        _count_failure_patterns(metrics)
        .select("*", inline(masks))
        .groupBy("rule")
        .agg(
            F.sum(
                when(bits.bitwiseAND(mask) != 0, col("documents")).otherwise(0)
            ).alias("failing_documents"),
            F.sum(when(is_regained, col("documents")).otherwise(0)).alias(
                "regained_documents"
            ),
            F.sum(when(is_regained, col("words")).otherwise(0)).alias("regained_words"),
        )
    )


def compare_policies(
    metrics: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count ``documents`` and ``words`` for each combination of ``kept_before`` and ``kept_after``."""
    bits = col("failure_bits")
    return (
        _count_failure_patterns(metrics)
        .groupBy(
            old_policy.accepts(bits).alias("kept_before"),
            new_policy.accepts(bits).alias("kept_after"),
        )
        .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    )


def _count_failure_patterns(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    metrics_col = map_texts(
        measure, ", ".join(f"{name} long" for name in METRICS), "text"
    )
    bits = (
        when(expr(condition), rule_mask(rule)).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    metrics = (
        docs.select(passthrough_col, metrics_col.alias("measured"))
        .select("*", "measured.*")
        .drop("measured")
    )
    return metrics.withColumn(
        "failure_bits", reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
    )


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute the ``METRICS`` for each text."""
    words = split_words(texts)
    lines = split_lines(texts)
    vocabulary = words.vocabulary
    text_idx = words.owners

    pair_text_idx, _, counts = count_pairs(text_idx, words.codes)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, pair_text_idx, counts)
    n_distinct_lines = np.bincount(
        count_pairs(lines.owners, lines.codes)[0], minlength=len(texts)
    )

    return to_struct_array(
        n_words=words.lengths,
        word_chars=words.total_by_spelling(pc.utf8_length(vocabulary)),
        n_symbols=words.total_by_spelling(
            pc.count_substring_regex(vocabulary, "[#*$%&|<>]")
        ),
        n_dup_lines=lines.lengths - n_distinct_lines,
        n_repeat_words=words.total(_in_repeated_window(words)),
        n_letter_words=_count_matching(words, r"\pL"),
        n_upper_words=words.total_by_spelling(pc.utf8_is_upper(vocabulary)),
        n_stutter_words=words.total(
            np.diff(text_idx << 32 | words.codes, prepend=-1) == 0
        ),
        n_top_word=top_word_counts,
        n_broken_words=_count_matching(words, r"[\p{Cc}\x{FFFD}]"),
        n_lines=lines.lengths,
        n_bullet_lines=_count_matching(lines, r"^\s*[-*•·‣▪]\s"),
        n_ellipsis_lines=_count_matching(lines, r"(\.\.\.|…)\s*$"),
    )


def _count_matching(words: Words, pattern: str) -> np.ndarray:
    return words.total_by_spelling(pc.match_substring_regex(words.vocabulary, pattern))


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in any n-gram window that repeats within the same text. Windows are compared by 64-bit hash."""
    text_idx = words.owners
    n_windows = max(0, len(text_idx) - REPEAT_WINDOW + 1)
    codes = words.codes.astype(np.uint64)
    hashes = text_idx[:n_windows]
    for offset in range(REPEAT_WINDOW):
        hashes = mix64(hashes) ^ codes[offset : offset + n_windows]

    starts = np.flatnonzero(text_idx[:n_windows] == text_idx[REPEAT_WINDOW - 1 :])
    _, window_idx, counts = np.unique(
        hashes[starts], return_inverse=True, return_counts=True
    )
    repeated_starts = starts[counts[window_idx] > 1]
    is_repeated = np.zeros(len(text_idx), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return is_repeated
