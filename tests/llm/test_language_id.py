"""Test language identification against a reference naive Bayes model and held-out documents."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallymill.llm import language_id, queries
from tallymill.llm.tables import read_corpus_table
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import sample_dir

TRAINING = [
    ("the cat", "en"),
    ("the cat", "en"),
    ("a hat", "en"),
    ("der Bär hat", "de"),
    ("кошка спит", "ru"),
]


@pytest.fixture(scope="module")
def model(spark):
    texts, languages = zip(*TRAINING, ("no label", None), (None, "fr"), ("123", "es"))
    return language_id.train(
        documents(spark, texts, lang=languages),
        longest_ngram=2,
        bucket_bits=18,
        smoothing=1e-4,
    )


def ngrams(text):
    normalized = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [
        normalized[start : start + n]
        for n in (1, 2)
        for start in range(len(normalized) - n + 1)
    ]


def compute_posteriors(text):
    joint = {}
    for language, n_texts in Counter(language for _, language in TRAINING).items():
        counts = Counter(
            ngram
            for sample, label in TRAINING
            if label == language
            for ngram in ngrams(sample)
        )
        likelihoods = (
            (counts[ngram] + 1e-4) / (counts.total() + 1e-4 * 2**18)
            for ngram in ngrams(text)
        )
        joint[language] = n_texts * math.prod(likelihoods)
    return {language: value / sum(joint.values()) for language, value in joint.items()}


def test_posteriors_match_naive_bayes_without_hashing(spark, model):
    texts = ["hat", "a", "T", "THE###BÄR 42", "кот", "r h"]
    assert model.languages == ["de", "en", "ru"]
    for row in language_id.detect_language(documents(spark, texts), model).collect():
        expected = compute_posteriors(row.text)
        assert row.lang_pred == max(expected, key=expected.get)
        assert row.score == pytest.approx(max(expected.values()), rel=1e-4)


def test_detect_language_handles_edge_case_rows(spark, model):
    long_mixed_text = "the cat " * 200_000 + "der bär " * 300_000
    docs = documents(
        spark,
        [None, "", " 12 - ?", "́", long_mixed_text, "cat", "cat"],
        doc_id=[None] * 7,
    )
    rows = language_id.detect_language(
        with_clashing_columns(docs.withColumn("score", lit("old"))), model
    ).collect()
    assert [row.lang_pred for row in rows] == ["und"] * 4 + ["de", "en", "en"]
    assert [row.score for row in rows[:5]] == [0, 0, 0, 0, 1]
    assert_clashing_columns_preserved(rows)


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, ["same", "same"], lang=["b", "a"])
    assert language_id.detect_language(docs, language_id.train(docs)).first()[-2:] == (
        "a",
        0.5,
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, ["some words"])
    assert language_id.detect_language(docs, language_id.train(docs)).first()[-2:] == (
        "und",
        0,
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="room for 2 languages"):
        language_id.train(
            documents(spark, ["x"] * 3, lang=["a", "b", "c"]), bucket_bits=22
        )


def test_held_out_accuracy(spark):
    data_dir = sample_dir("sf0.01")
    predictions_df = queries.languages(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
