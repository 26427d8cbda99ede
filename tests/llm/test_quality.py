"""Test quality metrics against a brute-force reference and handcrafted documents."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from tallymill.llm import quality, queries
from tallymill.llm.tables import read_corpus_table
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    generate_words,
    with_clashing_columns,
    split_words,
)
from tests.support import sample_dir

CLEAN_WORDS = generate_words("clean", 60)

# Synthetic low-quality texts, each designed to fail one rule.
TEXTS_BY_RULE = {
    "too_short": " ".join(CLEAN_WORDS[:19]),
    "repeated_passages": " ".join(CLEAN_WORDS[:50] + CLEAN_WORDS[:10]),
    "symbols": " ".join(word + "#" * (i < 7) for i, word in enumerate(CLEAN_WORDS)),
    "few_letters": " ".join(CLEAN_WORDS[:41] + [str(1000 + i) for i in range(19)]),
    "shouting": " ".join(CLEAN_WORDS).upper(),
    "stutter": " ".join(word for word in CLEAN_WORDS for _ in range(2)),
    "broken_encoding": " ".join(
        word + "�" * (i < 4) for i, word in enumerate(CLEAN_WORDS)
    ),
    "dominant_word": " ".join(f"{word} again" for word in CLEAN_WORDS),
    "odd_word_length": " ".join(word * 4 for word in CLEAN_WORDS),
    "repeated_lines": " ".join(CLEAN_WORDS) + "\nsame\nsame",
    "bullet_list": "\n".join(
        "• " + " ".join(CLEAN_WORDS[start : start + 10]) for start in range(0, 60, 10)
    ),
    "teasers": " ".join(CLEAN_WORDS) + "...",
}


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
        "n_stutter_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_lines": len(lines),
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["a ", "a a a b ", "😀#", "\n", "\r", "\xa0", "\x1c", "\x0b"]
            )
        ).map("".join)
    )
)
def test_metrics_match_brute_force_reference(texts):
    for metrics, text in zip(
        quality.measure(pa.array(texts, pa.string())).to_pylist(), texts, strict=True
    ):
        assert compute_reference_metrics(text).items() <= metrics.items()


def test_repeated_ngrams_are_counted_per_document():
    ngram = "a b c d e f g h"
    metrics = quality.measure(pa.array([ngram, ngram, f"{ngram} x {ngram}", "a " * 9]))
    assert metrics.field("n_repeat_words").to_pylist() == [0, 0, 16, 9]


@pytest.fixture(scope="module")
def ledger(spark):
    two_warning_text = TEXTS_BY_RULE["odd_word_length"] + "..."
    return quality.build_quality_metrics(
        documents(
            spark,
            [
                *TEXTS_BY_RULE.values(),
                " ".join(CLEAN_WORDS[:20]),
                two_warning_text,
                None,
            ],
        )
    )


def test_each_rule_sets_its_own_bit(ledger):
    bitmasks = [row.failure_bits for row in ledger.orderBy("doc_id").collect()]
    assert bitmasks == [
        *map(quality.rule_mask, quality.RULES),
        0,
        quality.rule_mask("odd_word_length", "teasers"),
        1,
    ]


def test_policies_can_be_applied_and_compared_on_same_metrics(ledger):
    def get_accepted_ids(policy):
        return sorted(
            row.doc_id
            for row in quality.apply_policy(ledger, policy).filter("kept").collect()
        )

    assert get_accepted_ids(quality.BASE_POLICY) == list(range(2, 14))
    assert get_accepted_ids(quality.CURRENT_POLICY) == list(range(7, 13))
    changes = quality.compare_policies(
        ledger, quality.BASE_POLICY, quality.CURRENT_POLICY
    ).collect()
    assert {row[:3] for row in changes} == {
        (False, False, 3),
        (True, False, 6),
        (True, True, 6),
    }


def test_ablation_counts_rejections_unique_to_each_rule(ledger):
    stats_by_rule = {
        row.rule: row[1:] for row in quality.ablate_rules(ledger).collect()
    }
    assert stats_by_rule["too_short"] == (2, 2, 19)
    assert stats_by_rule["stutter"] == (1, 1, 120)
    assert stats_by_rule["teasers"] == (2, 1, 60)
    assert stats_by_rule["bullet_list"] == (1, 0, 0)


def test_filter_preserves_accepted_rows_and_schema(spark):
    long_text = " ".join(generate_words("long", 500_000))
    repeated_suffix_text = long_text + " again" * 300_000
    texts = [" ".join(CLEAN_WORDS)] * 3 + [None, "", long_text, repeated_suffix_text]
    docs = with_clashing_columns(
        documents(spark, texts, doc_id=[1, 1, None, 2, 3, 4, 5])
    )
    accepted_df = quality.filter_accepted(docs)
    assert accepted_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in accepted_df.collect()) == {1: 2, None: 1, 4: 1}
    assert_clashing_columns_preserved(quality.filter_accepted(docs.limit(1)).collect())


def test_filter_decisions_match_sample_labels(spark):
    data_dir = sample_dir("sf0.01")
    labelled_df = queries.quality_ledger(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    matches_label = col("kept") == (col("quality") == 1)
    assert (
        labelled_df.filter("n_words >= 20")
        .agg(avg(matches_label.cast("int")))
        .first()[0]
        > 0.99
    )
