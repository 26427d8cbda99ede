"""Toxicity scoring with a weighted finite-state grammar and an insult lexicon learned from labels.

The lexicon assigns weights to *terms*, which are words or stems such as ``idiot*``. The grammar scales each
occurrence based on its clause: who is addressed, and whether it is negated or reported speech. Occurrences are
combined by noisy-OR: each independently makes the text toxic with probability ``1 - exp(-weight)``.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    log,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.abuse_grammar import WORD_LISTS, Symbol, build_grammar
from tallymill.llm.arrays import count_pairs, find_run_starts, to_numpy
from tallymill.llm.batches import map_texts, to_struct_array, flat_map_text_batches
from tallymill.llm.tables import store
from tallymill.llm.words import Words, split_words

DEFAULT_THRESHOLD = 0.3
STEM_LENGTHS = range(4, 9)

# Prior weight of a built-in insult or harm verb, and the strength of that prior as a pseudo-count.
LISTED_WEIGHT = 1.0
PRIOR_OCCURRENCES = 2.0

# Minimum log-likelihood ratio for a term overrepresented in toxic texts to become a candidate insult.
MIN_EVIDENCE = 3.0

# Discount on each term's expected toxic count, so that a single mislabelled text cannot make it an insult.
BENEFIT_OF_DOUBT = 0.5
EM_STEPS = 40

_PUNCTUATION = r'.!?;,:"“”„«»。！？'
_LISTED_TERMS = dict.fromkeys(
    f"{WORD_LISTS[Symbol.INSULT]} {WORD_LISTS[Symbol.HARM]}".split(), LISTED_WEIGHT
)


@dataclass(frozen=True)
class Lexicon:
    """Term ``weights`` and a ``background`` weight added to every text. The default lexicon needs no labels."""

    weights: Mapping[str, float] = field(default_factory=_LISTED_TERMS.copy)
    background: float = 0.01


def score(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` and ``n_clauses`` columns, replacing any existing columns with those names.

    ``score`` is the probability that the full ``text`` is toxic, ``predicted`` is 1 at or above ``threshold``, and
    ``n_clauses`` counts the matching clauses. A text with no matches, such as an empty or null one, is
    scored on the background weight alone. Rows are scored independently, without a shuffle.
    """
    weights_bc = docs.sparkSession.sparkContext.broadcast(dict(lexicon.weights))
    matcher = _LexiconMatcher()
    background = lexicon.background

    def score_texts(texts: pa.Array) -> pa.StructArray:
        terms = pa.array(weights_bc.value.keys(), pa.string())
        weights = np.array([*weights_bc.value.values()])
        text_idx, clause_idx, term_idx, factors = matcher.find(texts, terms)
        total_weights = (
            np.bincount(text_idx, factors * weights[term_idx], len(texts)) + background
        )
        n_clauses = np.bincount(
            count_pairs(text_idx, clause_idx)[0], minlength=len(texts)
        )
        return to_struct_array(score=-np.expm1(-total_weights), n_clauses=n_clauses)

    result = map_texts(score_texts, "score double, n_clauses long", "text")
    predicted = (result["score"] >= threshold).cast("int")
    return docs.withColumns(
        {
            "score": result["score"],
            "predicted": predicted,
            "n_clauses": result["n_clauses"],
        }
    )


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, max_labels: int = 50_000
) -> Lexicon:
    """Learn new insults and fit weights for new and built-in terms from ``labels`` (``doc_id``, ``toxic``).

    Training uses the full text of at most ``max_labels`` documents, sampled by a hash of their ids. Every
    term clearly associated with the toxic class is a candidate. A term that only co-occurs with real
    insults, such as a word in a heavily duplicated text, is explained away by them and gets no weight.

    Null labels are ignored, and a document is toxic if any of its labels is toxic. Returns the default
    lexicon unless the sample contains both toxic and clean documents.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    sample = store(doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels))
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("text", "toxic", "doc_id")
    )
    n_toxic, n_examples = (
        examples.drop("text").distinct().agg(count_if("toxic"), count("*")).first()
    )
    if n_toxic in (0, n_examples):
        return Lexicon()

    terms = sorted(
        {
            *_LISTED_TERMS,
            *_select_candidate_terms(examples.drop("doc_id"), n_toxic / n_examples),
        }
    )
    features = _extract_term_features(examples, terms).toArrow().sort_by("doc_id")
    text_idx = to_numpy(pc.list_parent_indices(features["terms"]))
    term_idx, values = (
        to_numpy(pc.list_flatten(features[name])) for name in ("terms", "amounts")
    )
    is_toxic = to_numpy(features["toxic"])[text_idx]
    weights, background = fit_weights(
        np.unique(text_idx[is_toxic], return_inverse=True)[1],
        term_idx[is_toxic],
        values[is_toxic],
        exposure=np.bincount(term_idx, values, len(terms)),
        prior=np.array([_LISTED_TERMS.get(term, 0.0) for term in terms]),
        sizes=(n_toxic, n_examples),
    )
    return Lexicon(
        {term: float(weight) for term, weight in zip(terms, weights) if weight >= 0.01},
        background,
    )


def fit_weights(
    text_idx: np.ndarray,
    term_idx: np.ndarray,
    values: np.ndarray,
    exposure: np.ndarray,
    prior: np.ndarray,
    sizes: tuple,
) -> tuple[np.ndarray, float]:
    """Fit the term weights and the background weight by expectation-maximisation.

    The first three arrays are the toxic texts' sparse document-term matrix in COO format. ``exposure`` is each
    term's total over all texts, and ``sizes`` is (toxic text count, total text count). Each step splits the
    responsibility for every toxic text among its terms, then divides each term's expected count by its exposure.
    """
    n_toxic, n_texts = sizes
    weights = np.full(len(prior), 0.25)
    background = 0.01
    for _ in range(EM_STEPS):
        inv_prob = -1 / np.expm1(
            -np.bincount(text_idx, values * weights[term_idx], n_toxic) - background
        )
        expected_counts = np.maximum(
            weights * np.bincount(term_idx, values * inv_prob[text_idx], len(prior))
            - BENEFIT_OF_DOUBT,
            0,
        )
        weights = (expected_counts + PRIOR_OCCURRENCES * prior) / (
            exposure + PRIOR_OCCURRENCES
        )
        background = (background * inv_prob.sum() + 0.1) / (n_texts + 10)
    return weights, float(background)


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words and single punctuation marks. The end of a line or text ends a clause."""
    terminator, separator = (pa.scalar(value, texts.type) for value in (" .", ""))
    words = split_words(
        pc.binary_join_element_wise(
            pc.replace_substring(texts, "\n", " . "), terminator, separator
        )
    )
    vocab = pc.replace_substring(pc.utf8_lower(words.vocabulary), "’", "'")
    has_non_alpha = pc.invert(pc.utf8_is_alpha(vocab))
    spaced = pc.replace_substring_regex(
        vocab.filter(has_non_alpha), rf"([{_PUNCTUATION}])|[^\pL\pM\pN']", r" \1 "
    )
    unquoted = pc.replace_substring_regex(spaced, "(^| )'+|'+( |$)", " ")
    return words.respell(pc.replace_with_mask(vocab, has_non_alpha, unquoted))


def _iter_words_and_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the vocabulary, then its stems for each stem length. Words shorter than that length give null."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(vocabulary, length, 2**31, "*")
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


class _LexiconMatcher:
    """Finds lexicon terms in texts and runs the grammar on the clauses that contain them."""

    def __init__(self) -> None:
        self.grammar = build_grammar()
        self.listed = {
            word: int(symbol)
            for symbol, words in WORD_LISTS.items()
            for word in words.split()
        }

    def find(self, texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the text, clause and term indices and the grammar factor of each match with a positive factor."""
        words = _tokenize(texts)
        vocab_terms = np.array(
            [
                to_numpy(pc.index_in(forms, terms).fill_null(-1))
                for forms in _iter_words_and_stems(words.vocabulary)
            ]
        )
        listed_idx = pc.index_in(
            words.vocabulary, pa.array(self.listed.keys(), pa.string())
        )
        vocab_symbols = to_numpy(
            pa.array(self.listed.values(), pa.int8()).take(listed_idx).fill_null(0)
        )
        symbols = np.where(
            (vocab_symbols == Symbol.WORD) & (vocab_terms >= 0).any(axis=0),
            Symbol.INSULT,
            vocab_symbols,
        )[words.codes]

        is_stop = symbols == Symbol.STOP
        is_trigger = (symbols == Symbol.INSULT) | (symbols == Symbol.HARM)
        clause_idx = np.cumsum(is_stop) - is_stop
        token_idx = np.flatnonzero(np.isin(clause_idx, clause_idx[is_trigger]))
        factors = self.grammar.weigh(symbols[token_idx])
        candidates = vocab_terms[:, words.codes[token_idx]]
        form_idx, hits = np.nonzero(
            (candidates >= 0) & is_trigger[token_idx] & (factors > 0)
        )
        return (
            words.owners[token_idx[hits]],
            clause_idx[token_idx[hits]],
            candidates[form_idx, hits],
            factors[hits],
        )


def _select_candidate_terms(examples: DataFrame, base_rate: float) -> list[str]:
    counts = flat_map_text_batches(
        examples,
        _count_document_frequencies,
        "term string, toxic long, clean long",
        4 * 2**20,
    )
    n_toxic, n_clean = col("toxic"), col("clean")
    toxic_rate = n_toxic / (n_toxic + n_clean)
    llr = n_toxic * log(toxic_rate / base_rate) + n_clean * zeroifnull(
        log((1 - toxic_rate) / (1 - base_rate))
    )
    candidates = (
        counts.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            (n_toxic > 1) & (toxic_rate > math.sqrt(base_rate)) & (llr >= MIN_EVIDENCE)
        )
    )
    return [row["term"] for row in candidates.select("term").collect()]


def _count_document_frequencies(texts: pa.Array, is_toxic: pa.Array) -> Iterator[dict]:
    """Count each term's document frequency in the toxic and clean classes."""
    words = _tokenize(texts)
    word_text_idx, codes, _ = count_pairs(words.owners, words.codes)
    for terms in map(pc.dictionary_encode, _iter_words_and_stems(words.vocabulary)):
        term_codes = to_numpy(terms.indices.fill_null(-1))[codes]
        text_idx, term_idx, _ = count_pairs(
            word_text_idx[term_codes >= 0], term_codes[term_codes >= 0]
        )
        n_toxic = np.bincount(
            term_idx[to_numpy(is_toxic)[text_idx]], minlength=len(terms.dictionary)
        )
        yield {
            "term": terms.dictionary,
            "toxic": n_toxic,
            "clean": np.bincount(term_idx) - n_toxic,
        }


def _extract_term_features(examples: DataFrame, terms: list[str]) -> DataFrame:
    """Return term indices (``terms``) and grammar-weighted counts (``amounts``) for each document with a match."""
    matcher = _LexiconMatcher()
    lexicon = pa.array(terms)

    def extract_features(
        texts: pa.Array, is_toxic: pa.Array, doc_ids: pa.Array
    ) -> Iterator[dict]:
        text_idx, _, term_idx, factors = matcher.find(texts, lexicon)
        pair_keys, pair_idx = np.unique(
            text_idx * len(lexicon) + term_idx, return_inverse=True
        )
        text_idx, term_idx = np.divmod(pair_keys, len(lexicon))
        starts = find_run_starts(text_idx)
        offsets = np.append(starts, len(text_idx))
        yield {
            "doc_id": doc_ids.take(text_idx[starts]),
            "toxic": is_toxic.take(text_idx[starts]),
            "terms": pa.ListArray.from_arrays(offsets, term_idx),
            "amounts": pa.ListArray.from_arrays(
                offsets, np.bincount(pair_idx, factors)
            ),
        }

    id_type = examples.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, toxic boolean, terms array<int>, amounts array<double>"
    return flat_map_text_batches(examples, extract_features, schema).dropDuplicates(
        ["doc_id"]
    )
