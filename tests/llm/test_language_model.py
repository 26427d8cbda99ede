"""Test the deleted interpolation language model against a pure Python reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallymill.llm import interpolation, language_model
from tallymill.llm.arrays import compress_integers, decompress_integers
from tallymill.llm.language_model import score_documents
from tests.llm.support import documents, with_clashing_columns, split_words


def tokenize(text):
    return [word.encode().lower() for word in split_words(text)] + ["end"]


def count(texts):
    ngrams, contexts = Counter(), Counter()
    for history, token in (
        trigram for text in texts for trigram in extract_trigrams(text)
    ):
        for start in range(3):
            ngrams[history[start:], token] += 1
            contexts[history[start:]] += 1
    return ngrams, contexts


def extract_trigrams(text):
    padded = ["start", "start", *tokenize(text)]
    return [(tuple(padded[i - 2 : i]), padded[i]) for i in range(2, len(padded))]


def estimate_probabilities(text, ngrams, contexts, vocab_size):
    for history, token in extract_trigrams(text):
        seen = [history[start:] for start in (2, 1, 0) if contexts[history[start:]]]
        bucket = len(seen), contexts[seen[-1]].bit_length()
        yield bucket, [
            1 / (vocab_size + 1),
            *(ngrams[context, token] / contexts[context] for context in seen),
        ]


def compute_reference_scores(train_texts, texts):
    vocab_size = len({token for text in train_texts for token in tokenize(text)})
    held_out = defaultdict(list)
    corpus_counts = count(train_texts)
    for text in train_texts:
        leave_one_out_counts = (
            totals - doc_counts
            for totals, doc_counts in zip(corpus_counts, count([text]))
        )
        for bucket, row in estimate_probabilities(
            text, *leave_one_out_counts, vocab_size
        ):
            held_out[bucket].append(row)
    weights = {
        bucket: interpolation.fit_mixture_weights(np.array(rows), np.ones(len(rows)))
        for bucket, rows in held_out.items()
    }
    return [
        sum(
            math.log10(weights[max(key for key in weights if key <= bucket)] @ row)
            for bucket, row in rows
        )
        for rows in (
            estimate_probabilities(text, *corpus_counts, vocab_size) for text in texts
        )
    ]


def chained_text(seed):
    """Generate synthetic text from a noisy first-order Markov chain."""
    rng, words = random.Random(seed), [seed % 30]
    while len(words) < 50:
        words.append(
            (7 * words[-1] + rng.randrange(3)) % 30
            if rng.random() < 0.9
            else rng.randrange(300)
        )
    return " ".join(f"w{word}" for word in words)


@pytest.fixture(scope="module")
def scored(spark):
    train_texts = [*map(chained_text, range(80)), chained_text(0), None, "W1 É"]
    held_out = chained_text(1000)
    texts = [
        *train_texts,
        held_out,
        " ".join(sorted(held_out.split())),
        "",
        "unseen w1\xa0w2 é\tW2 É",
        "w1 " * 3000,
    ]
    docs = with_clashing_columns(documents(spark, texts))
    return (
        train_texts,
        texts,
        sorted(
            score_documents(
                docs, col("doc_id") < len(train_texts), chunk_bytes=3000
            ).collect()
        ),
    )


def test_token_counts_and_baseline_scores_are_exact(scored):
    train_texts, texts, rows = scored
    counts = Counter(token for text in train_texts for token in tokenize(text))
    for row, text in zip(rows, texts, strict=True):
        token_freqs = [counts[token] for token in tokenize(text)]
        assert row[1:5] == (
            row.doc_id < len(train_texts),
            len(token_freqs),
            sum(map(bool, token_freqs)),
            counts.total(),
        )
        baseline = sum(
            math.log10((freq + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for freq in token_freqs
        )
        assert row.base_score == pytest.approx(baseline, rel=1e-12)


def test_scores_match_reference_model_fitted_on_all_trigrams(scored):
    train_texts, texts, rows = scored
    assert [row.score for row in rows] == pytest.approx(
        compute_reference_scores(train_texts, texts), rel=0.02
    )


def test_multi_stage_aggregation_preserves_scores(spark, scored, monkeypatch):
    train_texts, texts, rows = scored
    monkeypatch.setattr(language_model, "CHUNKS_PER_TASK", 4)
    scores_df = score_documents(
        documents(spark, texts), col("doc_id") < len(train_texts), chunk_bytes=3000
    )
    for row, expected in zip(sorted(scores_df.collect()), rows, strict=True):
        assert row[:5] == expected[:5] and row[5:] == pytest.approx(
            expected[5:], rel=1e-9
        )


def test_word_order_affects_held_out_score(scored):
    held_out, reordered = scored[2][-5:-3]
    assert held_out.base_score == pytest.approx(reordered.base_score)
    assert reordered.score < held_out.base_score < held_out.score


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.5, 0.1], [0.3, 0.1], [0.2, 0.8]])
    weights = interpolation.fit_mixture_weights(
        components, 1e6 * components @ [0.25, 0.75]
    )
    assert weights == pytest.approx([0.25, 0.75], abs=1e-3)


def test_log_probability_is_zero_without_training_rows(spark):
    docs = documents(spark, ["a b", "a b", None], doc_id=[None, None, 1])
    rows = score_documents(docs, col("lang") == "en", order=1).collect()
    assert Counter(rows) == {
        (None, False, 3, 0, 0, 0, 0, 1): 2,
        (1, False, 1, 0, 0, 0, 0, 1): 1,
    }


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_integer_compression_is_lossless(values):
    assert (
        decompress_integers(compress_integers(np.array(values, np.uint64))).tolist()
        == values
    )
