"""Test the abuse grammar against hand-computed clause weights, and the learned lexicon against held-out labels."""

import math
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries, toxicity
from tallymill.llm.abuse_grammar import CASCADE, Symbol, build_grammar
from tallymill.llm.tables import read_corpus_table
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    generate_words,
    table,
    with_clashing_columns,
)
from tests.support import sample_dir

# These insults and threats are synthetic test data.
WEIGHTS = {
    "what an idiot": 1,
    "'IDIOT'###": 1,
    "You are an idiot!": 2,
    "idiot,you": 2,
    "you total idiot": 3,
    "stupid idiot": 2.5,
    "An idiot came.\nI like you": 1,
    "idiot\nyou are welcome": 1,
    "you are not an idiot": 0.1,
    "you aren’t stupid": 0.1,
    "no, you idiot": 2,
    "not that it helps an idiot": 1,
    "they said you are an idiot": 0.2,
    'the word "idiot" is rude, moron': 1.2,
    "I will kill you": 2,
    "I will never hurt you": 0,
    "this will kill the process": 0,
    "the news hurt her": 0.2,
    "Du bist ein Trottel": 2,
    "fine " * 500_000 + "idiot": 1,
    "an idiom": 0,
    "": 0,
    None: 0,
}
GRAMMAR = build_grammar()


def test_scores_match_expected_clause_weights(spark):
    docs = with_clashing_columns(
        documents(
            spark, [*WEIGHTS, "what an idiot"], doc_id=[None] * (len(WEIGHTS) + 1)
        )
    )
    rows = toxicity.score(docs).collect()
    assert [-math.log1p(-row.score) - 0.01 for row in rows] == pytest.approx(
        [*WEIGHTS.values(), 1]
    )
    assert all(
        row.predicted == (WEIGHTS[row.text] >= 1)
        and row.n_clauses == (WEIGHTS[row.text] > 0)
        for row in rows
    )
    assert_clashing_columns_preserved(rows)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([symbol for symbol in Symbol if symbol != Symbol.STOP]),
        max_size=12,
    )
)
def test_composed_grammar_matches_sequential_transducers(clause):
    symbols = [*clause, Symbol.STOP]
    weights = np.ones(len(clause) + 1)
    for transducer in CASCADE:
        state = transducer.start
        for i, symbol in enumerate(symbols):
            state, symbols[i], weight = transducer.arc(state, symbol)
            weights[i] *= weight
    assert GRAMMAR.weigh(np.array([*clause, Symbol.STOP] * 2)) == pytest.approx(
        np.tile(weights * weights[-1], 2)
    )


def test_lexicon_learns_insult_stems_and_ignores_neutral_words(spark):
    # Words starting with "zorb" are synthetic insults. "lantern" appears only in one heavily duplicated toxic text.
    toxic_texts = [
        " ".join([*generate_words(seed, 20), f"zorb{seed}"]) for seed in range(30)
    ] + ["lantern zorba zorbe"] * 10
    clean_texts = [
        " ".join([*generate_words(seed, 20), "trash"]) for seed in range(100, 300)
    ]
    labels = [{"doc_id": i, "toxic": int(i < 40)} for i in range(240)]
    labels += [
        {"doc_id": 0, "toxic": 0},
        {"doc_id": 50},
        {"toxic": 1},
        {"doc_id": 999, "toxic": 1},
    ]
    lexicon = toxicity.learn_lexicon(
        documents(spark, toxic_texts + clean_texts), table(spark, "labels", labels)
    )
    eval_docs = documents(
        spark, ["a zorbish remark", "a lantern", "take out the trash", "an idiot"]
    )
    assert [row.predicted for row in toxicity.score(eval_docs, lexicon).collect()] == [
        1,
        0,
        0,
        1,
    ]


def test_lexicon_learns_rare_insult_despite_long_duplicated_text(spark):
    # "zorb" is a synthetic insult. The duplicated text's 4,096 synthetic words and their stems yield 24,576 terms.
    duplicated_text = (
        " ".join("".join(letters) + "ling" for letters in product("bcdfghjk", repeat=4))
        + ". You idiot"
    )
    texts = (
        [duplicated_text] * 8
        + [f"case {i} zorb" for i in range(6)]
        + [f"case {i}" for i in range(100)]
    )
    labels_df = table(
        spark,
        "labels",
        [{"doc_id": i, "toxic": int(i < 14)} for i in range(len(texts))],
    )
    lexicon = toxicity.learn_lexicon(documents(spark, texts), labels_df)
    eval_docs = documents(spark, ["a zorb", "a bcdfling"])
    assert [row.predicted for row in toxicity.score(eval_docs, lexicon).collect()] == [
        1,
        0,
    ]


def test_single_class_labels_yield_default_lexicon(spark):
    labels_df = table(spark, "labels", [{"doc_id": 0, "toxic": 1}])
    assert (
        toxicity.learn_lexicon(documents(spark, [None]), labels_df)
        == toxicity.Lexicon()
    )


def test_empty_labelled_texts_yield_default_weights(spark):
    labels_df = table(
        spark, "labels", [{"doc_id": 0, "toxic": 1}, {"doc_id": 1, "toxic": 0}]
    )
    assert (
        toxicity.learn_lexicon(documents(spark, [None, ""]), labels_df).weights
        == toxicity.Lexicon().weights
    )


def test_held_out_f1_score(spark):
    data_dir = sample_dir("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    assert (
        labelled_df.selectExpr(
            "2 * sum(toxic * predicted) / sum(toxic + predicted)"
        ).first()[0]
        > 0.93
    )
