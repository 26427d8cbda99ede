"""Information-theoretic sanitisation of personal data, based on Sánchez and Batet's "C-sanitized" (2016).

Masking an e-mail address is not enough if a nearby surname allows re-identification. Each identifier is
therefore a protected *entity*, and corpus statistics measure how much each *term* discloses about it:

    disclosure = PMI(entity, term) / IC(entity) = 1 - log P(entity | term) / log P(entity)

``P(entity)`` is the fraction of rows containing the entity, and ``P(entity | term)`` is the fraction of rows with
the term that also contain the entity, at any distance. A disclosure of 1 means the term fully reveals the entity.

Counts cover every row and stay in distributed tables. Only rows containing a disclosing term are shuffled.
"""

import math
import re
import string
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    pmod,
    shiftright,
    struct,
)

from tallymill.llm.arrays import count_pairs, mix64
from tallymill.llm.batches import map_texts, iter_text_slices
from tallymill.llm.identifiers import Span, extract_digits, find_identifiers
from tallymill.llm.tables import left_join_lookup, store, text_digest
from tallymill.llm.words import WORD_PATTERN, Words, hash_strings, split_words
from tallymill.operators.skew import skew_safe_join

# Span kind for disclosing terms, used alongside the identifier kinds.
TERM = "term"

# Size of the bitmap that tasks use to skip irrelevant terms. False positives cost time but do not affect results.
FILTER_BITS = 2**25

_PUNCTUATION = string.punctuation + "“”„‘’«»…¿¡"
_EMPTY_TERM_HASH = hash_strings(pa.array([""])).view(np.int64)[0]


@dataclass(frozen=True)
class SanitizationPolicy:
    """Generalises terms whose disclosure is at least ``generalize_at``, and removes those at ``remove_at`` or above.

    A term is a lowercased word with surrounding punctuation stripped. It must co-occur with the entity
    in at least ``min_texts`` distinct texts. To be redacted even in texts without the entity, at least
    ``min_independent`` of those texts must not be near duplicates of each other. Generalisation replaces a term
    with its entry in ``broader``, falling back to ``[NAME]``, ``[NUMBER]`` or ``[WORD]``.

    ``names`` lists additional entities to protect, such as people or illnesses.
    """

    generalize_at: float = 0.9
    remove_at: float = 0.99
    min_texts: int = 2
    min_independent: float = 3
    broader: Mapping[str, str] = field(default_factory=dict)
    names: Collection[str] = ()


def sanitize(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Add ``spans`` and ``sanitized`` columns, replacing any existing columns with those names.

    ``spans`` lists the ``kind``, ``start`` and ``end`` (in code points) of every identifier and disclosing
    term in the full ``text``, in order. ``sanitized`` replaces each span with a placeholder; overlapping
    spans share one. A null text has no spans and stays null. Duplicate rows are preserved.
    """
    annotated = _annotate(docs, policy)
    row = (
        col("row")
        .withField("spans", col("found.spans"))
        .withField("sanitized", col("sanitized"))
    )
    return annotated.select(row.alias("row")).select("row.*")


def redact(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Replace ``text`` with its sanitised form (see :func:`sanitize`), preserving all rows and columns."""
    row = col("row").withField("text", col("sanitized"))
    return _annotate(docs, policy).select(row.alias("row")).select("row.*")


def _annotate(docs: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    texts = docs.select("text")
    schema = "array<struct<entities array<string>, family long, terms array<long>>>"
    annotations = map_texts(partial(_find_mentions, policy), schema, "text")
    entity_docs = store(texts.select(text_digest().alias("key"), inline(annotations)))
    mentions = entity_docs.select("key", "family", explode("entities").alias("entity"))
    mentions = store(
        mentions.groupBy(*mentions.columns).agg(count("*").alias("n_rows"))
    )
    to_hide = _find_terms_to_redact(
        texts,
        mentions,
        _compute_disclosure_scores(texts, entity_docs, mentions, policy),
        policy,
    )

    schema = "spans array<struct<kind string, start int, end int>>, rewritten string"
    annotations = map_texts(
        partial(_sanitize_texts, policy), schema, "row.text", "terms"
    )
    annotated = left_join_lookup(docs, text_digest(), to_hide).withColumn(
        "found", annotations
    )
    return annotated.withColumn("sanitized", coalesce("found.rewritten", "row.text"))


def _compute_disclosure_scores(
    texts: DataFrame,
    entity_docs: DataFrame,
    mentions: DataFrame,
    policy: SanitizationPolicy,
) -> DataFrame:
    """Return (``entity``, ``term``) pairs that meet the ``disclosure`` threshold, with their ``independent`` count.

    Near duplicates usually share a ``family``, so ``independent``, the effective number of families,
    counts them roughly once.
    """
    cooccurrences = (
        _join_mentions_to_terms(
            texts,
            entity_docs,
            _filter_frequent_entities(mentions, texts.count(), policy),
        )
        .groupBy("entity", "information", "term", "with_term", "family")
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("n_texts"))
        .groupBy("entity", "information", "term", "with_term")
        .agg(
            F.sum("n_rows").alias("together"),
            F.sum("n_texts").alias("n_texts"),
            (F.pow(F.sum("n_texts"), 2) / F.sum(F.pow("n_texts", 2))).alias(
                "independent"
            ),
        )
        .filter(col("n_texts") >= policy.min_texts)
    )
    disclosure = 1 - log(col("with_term") / col("together")) / col("information")
    scored = cooccurrences.select(
        "entity", "term", "independent", disclosure.alias("disclosure")
    )
    return store(scored.filter(col("disclosure") >= policy.generalize_at))


def _filter_frequent_entities(
    mentions: DataFrame, n_rows: int, policy: SanitizationPolicy
) -> DataFrame:
    """Keep mentions of entities found in enough distinct texts, adding ``information`` and ``reach``.

    ``reach`` is a document frequency bound: a term in more rows cannot meet the disclosure threshold,
    even if it appears in every row that contains the entity.
    """
    information = math.log(max(n_rows, 1)) - log("with_entity")
    max_doc_freq = ceil(
        col("with_entity") * exp((1 - policy.generalize_at) * information)
    )
    entities = (
        mentions.groupBy("entity")
        .agg(F.sum("n_rows").alias("with_entity"), count("*").alias("n_texts"))
        .filter((col("n_texts") >= policy.min_texts) & (information > 1e-12))
        .select("entity", information.alias("information"), max_doc_freq.alias("reach"))
    )
    return store(skew_safe_join(mentions, entities, ["entity"]))


def _join_mentions_to_terms(
    texts: DataFrame, entity_docs: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Join each mention to every ``term`` in its text whose document frequency (``with_term``) is at most ``reach``."""
    freq_limits = mentions.groupBy("key").agg(F.max("reach").alias("reach"))
    term_lists = (
        entity_docs.select("key", "terms")
        .dropDuplicates(["key"])
        .join(freq_limits, "key")
    )
    doc_terms = store(term_lists.select("key", "reach", explode("terms").alias("term")))
    counts = texts.mapInArrow(
        partial(_count_document_frequencies, _build_term_bitmap(doc_terms)),
        "term long, n long",
    )
    doc_freqs = store(counts.groupBy("term").agg(F.sum("n").alias("with_term")))

    within_limit = col("with_term") <= col("reach")
    rare_terms = (
        skew_safe_join(doc_terms, doc_freqs, ["term"])
        .filter(within_limit)
        .drop("reach")
    )
    return rare_terms.join(mentions, "key").filter(within_limit)


def _find_terms_to_redact(
    texts: DataFrame,
    mentions: DataFrame,
    disclosures: DataFrame,
    policy: SanitizationPolicy,
) -> DataFrame:
    """Return the disclosing ``terms`` per text ``key``, each with its maximum disclosure. Omit texts with none."""
    candidates = map_texts(
        partial(_list_candidate_terms, _build_term_bitmap(disclosures)),
        "array<long>",
        "text",
    )
    doc_terms = store(
        texts.select(
            text_digest().alias("key"), explode(candidates).alias("term")
        ).distinct()
    )

    mention_flags = mentions.select("key", "entity", lit(True).alias("is_named"))
    return store(
        skew_safe_join(doc_terms, disclosures, ["term"])
        .join(mention_flags, ["key", "entity"], "left")
        .filter(col("is_named") | (col("independent") >= policy.min_independent))
        .groupBy("key", "term")
        .agg(F.max("disclosure").alias("disclosure"))
        .groupBy("key")
        .agg(collect_list(struct("term", "disclosure")).alias("terms"))
    )


def _build_term_bitmap(terms: DataFrame) -> Broadcast:
    """Build and broadcast a fixed-size bitmap with the bit for each ``term`` set."""
    bit = pmod("term", lit(FILTER_BITS))
    mask = call_function("shiftleft", lit(1).cast("long"), (bit % 64).cast("int"))
    bitmap_words = (
        terms.groupBy(shiftright(bit, 6).alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return terms.sparkSession.sparkContext.broadcast(bitmap)


def _normalize_terms(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))


def _hash_terms(words: Words) -> np.ndarray:
    """Normalise and hash each vocabulary entry."""
    return hash_strings(_normalize_terms(words.vocabulary)).view(np.int64)


def _filter_terms_by_bitmap(
    bitmap: Broadcast, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term hash) pairs for terms whose bit is set."""
    words = split_words(texts)
    terms, vocab_to_term = np.unique(_hash_terms(words), return_inverse=True)
    in_bitmap = (bitmap.value[terms % FILTER_BITS >> 6] >> terms % 64 & 1).astype(bool)[
        vocab_to_term
    ][words.codes]
    text_idx, term_idx, _ = count_pairs(
        words.owners[in_bitmap], vocab_to_term[words.codes[in_bitmap]]
    )
    return text_idx, terms[term_idx]


def _count_document_frequencies(
    bitmap: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the per-partition document frequency of each term that passes the bitmap filter."""
    counts = Counter()
    for texts in (batch["text"].drop_null() for batch in batches):
        for row_slice in iter_text_slices(texts):
            terms, doc_freqs = np.unique(
                _filter_terms_by_bitmap(bitmap, texts[row_slice])[1], return_counts=True
            )
            counts.update(dict(zip(terms.tolist(), doc_freqs.tolist())))
    if counts:
        yield pa.record_batch({"term": list(counts), "n": list(counts.values())})


def _list_candidate_terms(bitmap: Broadcast, texts: pa.Array) -> pa.Array:
    text_idx, terms = _filter_terms_by_bitmap(bitmap, texts)
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), terms
    )


def _term_sequences(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    terms = _hash_terms(words)[words.codes]
    return [terms[start:end] for start, end in pairwise(words.bounds)]


def _find_mentions(policy: SanitizationPolicy, texts: pa.Array) -> list[list[tuple]]:
    """Return a list per text with one (entities, family, distinct terms) record, or empty if it has no entities."""
    text_spans = [
        (text, find_identifiers(text, policy.names)) for text in texts.to_pylist()
    ]
    sequences = iter(
        _term_sequences(texts.filter([bool(spans) for _, spans in text_spans]))
    )
    return [
        [_build_mention_record(text, spans, next(sequences))] if spans else []
        for text, spans in text_spans
    ]


def _build_mention_record(
    text: str, identifiers: Sequence[Span], terms: np.ndarray
) -> tuple:
    """Return a text's entities, family (a MinHash of its term bigrams) and distinct terms outside identifiers."""
    minhash = int(
        mix64(mix64(np.roll(terms, 1)) + terms.view(np.uint64)).view(np.int64).min()
    )
    word_starts = [word.start() for word in re.finditer(WORD_PATTERN, text)]
    entities = set()
    for span in identifiers:
        terms[
            bisect_right(word_starts, span.start)
            - 1 : bisect_left(word_starts, span.end)
        ] = _EMPTY_TERM_HASH
        value = text[span.start : span.end]
        entities.add(
            f"{span.kind} {extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"
        )
    return (
        sorted(entities),
        minhash,
        np.unique(terms[terms != _EMPTY_TERM_HASH]).tolist(),
    )


def _sanitize_texts(
    policy: SanitizationPolicy, texts: pa.Array, to_hide: pa.Array
) -> list[tuple]:
    """Return (spans, sanitised text) for each text. The sanitised text is None if there are no spans."""
    sequences = iter(_term_sequences(texts.filter(to_hide.is_valid())))
    results = []
    for text, disclosing_terms in zip(texts.to_pylist(), to_hide.to_pylist()):
        edits = [
            (span, f"[{span.kind.upper()}]")
            for span in find_identifiers(text, policy.names)
        ]
        if disclosing_terms:
            disclosures = {
                entry["term"]: entry["disclosure"] for entry in disclosing_terms
            }
            for word, term in zip(
                re.finditer(WORD_PATTERN, text), next(sequences).tolist()
            ):
                if term in disclosures:
                    edits.append(_redact_term(word, disclosures[term], policy))
            edits.sort(key=lambda edit: edit[0].start)
        results.append(
            ([span for span, _ in edits], _apply_edits(text, edits) if edits else None)
        )
    return results


def _redact_term(
    word: re.Match, disclosure: float, policy: SanitizationPolicy
) -> tuple[Span, str]:
    start = word.end() - len(word[0].lstrip(_PUNCTUATION))
    stripped = word[0].strip(_PUNCTUATION)
    fallback = (
        "[NUMBER]"
        if stripped[0].isdigit()
        else "[NAME]" if stripped[0].isupper() else "[WORD]"
    )
    placeholder = (
        "[REMOVED]"
        if disclosure >= policy.remove_at
        else policy.broader.get(stripped.lower(), fallback)
    )
    return Span(TERM, start, start + len(stripped)), placeholder


def _apply_edits(text: str, edits: Sequence[tuple[Span, str]]) -> str:
    parts, cursor = [], 0
    for span, placeholder in edits:
        if span.start >= cursor:
            parts += text[cursor : span.start], placeholder
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
