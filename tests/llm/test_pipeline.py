"""Test each pipeline stage on synthetic documents, and every job on empty tables."""

import base64
from collections import Counter

import pytest

import corpus_pipeline
from tallymill.cli import discover_jobs
from tallymill.llm import queries
from tallymill.llm.tables import SCHEMAS, store
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    generate_words,
    table,
    with_clashing_columns,
)


@pytest.fixture(autouse=True)
def byte_tokenizer(tmp_path, monkeypatch):
    """Set up a tokenizer vocabulary with one token per byte."""
    lines = (
        f"{base64.b64encode(bytes([byte])).decode()} {byte}\n" for byte in range(256)
    )
    (tmp_path / "byte_bpe_multi_50k.tiktoken").write_text("".join(lines))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in SCHEMAS:
        table(spark, name, []).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark):
    clean_texts = [" ".join(generate_words(seed, 100)) for seed in range(19)]
    # The email address is synthetic test data.
    pii_text = " ".join(generate_words("private", 99)) + " someone@example.org"
    texts = [
        *clean_texts,
        pii_text,
        clean_texts[0],
        clean_texts[1] + " more",
        "too short",
        clean_texts[2].upper(),
        None,
        clean_texts[3],
    ]
    sources = ["a"] * 10 + [None] * 10 + ["a"] * 6
    docs = input_df = with_clashing_columns(
        documents(spark, texts, source=sources, doc_id=[*range(25), 3])
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = store(stage(spark, docs, ""))
        results.append(sorted(docs.collect(), key=lambda row: row.doc_id))
        assert_clashing_columns_preserved(results[-1])
    accepted, deduplicated, redacted, mixed, tokenized = results

    assert Counter(row.doc_id for row in accepted) == Counter([*range(22), 3])
    assert [row.text for row in deduplicated] == [*clean_texts, pii_text]
    assert [row.text for row in redacted] == [
        *clean_texts,
        pii_text.replace("someone@example.org", "[EMAIL]"),
    ]
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert Counter(row.doc_id for row in mixed) == Counter([*range(10), *range(20)])
    assert [bytes(row.token_ids).decode() for row in tokenized] == [
        row.text for row in mixed
    ]


@pytest.mark.parametrize(
    "job",
    [*discover_jobs(queries).values(), corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_jobs_return_no_rows_for_empty_tables(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
