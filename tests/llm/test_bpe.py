"""Test that BPE matches tiktoken on unsegmented text and round-trips losslessly."""

import hashlib
import os

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import bpe, queries
from tallymill.llm.tables import read_corpus_table
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import sample_dir

MERGES = [b"  ", b"    ", b"\n\n", b"ab", b" ab", b"'s", b"\xc3\xa9", b"!!"]
RANKS = {
    token: rank
    for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *MERGES])
}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(st.text(" \n\t\xa0\x1c\x85'slé1²_!。字́", max_size=30), st.integers(1, 4))
def test_segmentation_preserves_split_pattern_matches(text, size):
    matches = [
        match
        for part in bpe.split_segments(text, size)
        for match in regex.findall(bpe.SPLIT_PATTERN, part)
    ]
    assert matches == regex.findall(bpe.SPLIT_PATTERN, text)


def test_segmented_encoding_matches_tiktoken_and_round_trips(spark):
    texts = [
        "ab's  ab!!!\n\n\né 字",
        "<|endoftext|>\0",
        "ab " * 50_000,
        "x" + " " * 3001 + "ab",
        "ab",
        "ab",
        "",
        None,
    ]
    docs = with_clashing_columns(documents(spark, texts, doc_id=[None] * len(texts)))
    rows = bpe.decode(bpe.encode(docs, RANKS, segment_chars=5), RANKS).collect()
    for row, text in zip(rows, texts, strict=True):
        assert row.token_ids == make_tiktoken_encoding(RANKS).encode_ordinary(
            text or ""
        )
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (text or "").encode(),
        )
    assert_clashing_columns_preserved(rows)


def test_encodes_whitespace_run_exceeding_regex_engine_limit(spark):
    text = "x" + " " * 1_200_001 + "ab"
    row = bpe.encode(documents(spark, [text]), RANKS, round_trip=True).first()
    assert (
        row.token_ids == [RANKS[b"x"], *[RANKS[b"    "]] * 300_000, RANKS[b" ab"]]
        and row.decoded == text.encode()
    )


def test_decode_returns_raw_bytes_or_null(spark):
    df = spark.createDataFrame(
        [([0xC3],), ([],), (None,), ([1, None],), ([9999],), ([-1],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(df.coalesce(1), RANKS).collect()] == [
        b"\xc3",
        b"",
        *[None] * 4,
    ]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the rank files in TOKENIZER_DIR"
)
def test_token_digests_match_tiktoken(spark):
    data_dir = sample_dir("sf0.001")
    encoding = make_tiktoken_encoding(bpe.read_ranks())
    digests = queries.token_digests(spark, data_dir)
    for row in digests.join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    ).collect():
        expected_ids = encoding.encode_ordinary(row.text)
        assert row.n_tokens == len(expected_ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(",".join(map(str, expected_ids)).encode()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
