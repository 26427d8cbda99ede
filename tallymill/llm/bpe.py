"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The rank file is read once on the driver and its vocabulary is broadcast. Rows are processed
independently, with no shuffle. Special-token strings are encoded as ordinary text.
"""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, size

from tallymill.llm.arrays import to_numpy
from tallymill.llm.batches import map_texts, to_struct_array

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenisation pattern used to build the rank files. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Longer texts are passed to tiktoken in segments of about this many characters.
SEGMENT_CHARS = 16_384

# Unicode whitespace, equivalent to \s in SPLIT_PATTERN. Python's \s also matches four control characters.
_WHITESPACE = r"[^\S\x1c-\x1f]"

# Safe split points: before the last whitespace character preceding a word, and between a letter or digit and
# punctuation. No SPLIT_PATTERN match crosses these boundaries or depends on the text beyond them.
_SAFE_BOUNDARY = re.compile(
    rf"(?={_WHITESPACE}[\S\x1c-\x1f])|(?<=[^\W_])(?=[!-/:-@\[-`{{-~、。，！？])"
)
_LONG_TRAILING_WHITESPACE = re.compile(
    rf"(?<!{_WHITESPACE}){_WHITESPACE}{{100000,}}+\Z"
)


def read_ranks(rank_file: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, defaulting to the multilingual file in ``TOKENIZER_DIR``."""
    if rank_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a rank file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_RANK_FILE}"
        )
    fields = (
        Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        .read_bytes()
        .split()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    round_trip: bool = False,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Tokenise the full ``text`` into ``token_ids`` and ``n_tokens``, overwriting those columns if present.

    Null text produces no tokens. ``round_trip`` also adds ``decoded`` as :func:`decode` would, in the same task.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast((_build_encoding(ranks), ranks))

    def encode_texts(texts: pa.Array) -> pa.StructArray:
        ids = [
            _encode_text(text, *vocab_bc.value, segment_chars)
            for text in texts.to_pylist()
        ]
        decoded = [
            vocab_bc.value[0].decode_bytes(token_ids) if round_trip else None
            for token_ids in ids
        ]
        return to_struct_array(
            token_ids=pa.array(ids, pa.list_(pa.int32())),
            decoded=pa.array(decoded, pa.binary()),
        )

    result = map_texts(encode_texts, "token_ids array<int>, decoded binary", "text")
    token_cols = {
        "token_ids": result["token_ids"],
        "n_tokens": size(result["token_ids"]).cast("long"),
    }
    return docs.withColumns(
        token_cols | ({"decoded": result["decoded"]} if round_trip else {})
    )


def decode(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into raw bytes in ``decoded``, overwriting that column if present.

    The bytes may not be valid UTF-8, as the ids can start or end mid-character. The result is null if
    the list is null or contains a null or out-of-vocabulary id.
    """
    vocab_bc = df.sparkSession.sparkContext.broadcast(
        (_build_encoding(ranks), frozenset(ranks.values()))
    )

    @arrow_udf("binary")
    def decode_token_ids(batch: pa.Array) -> pa.Array:
        encoding, vocab = vocab_bc.value
        rows = (
            to_numpy(row.values).tolist() if row.is_valid else [None] for row in batch
        )
        return pa.array(
            [
                encoding.decode_bytes(ids) if vocab.issuperset(ids) else None
                for ids in rows
            ],
            pa.binary(),
        )

    return df.withColumn("decoded", decode_token_ids("token_ids"))


def split_segments(text: str, min_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``min_chars`` characters, preserving its tokenisation."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + min_chars)
        end = boundary.start() if boundary else len(text)
        if text[end - 1].isspace() and (
            tail := _LONG_TRAILING_WHITESPACE.search(text, start + 1, end)
        ):
            yield text[start : tail.start()]
            start = tail.start()
        yield text[start:end]
        start = end


def _encode_text(
    text: str, encoding: tiktoken.Encoding, ranks: dict[bytes, int], min_chars: int
) -> list[int]:
    """Encode text one segment at a time.

    A whitespace-only segment is a single match. Very long ones use a catch-all pattern to avoid a stack
    overflow in tiktoken's regex engine.
    """
    ids = []
    for segment in split_segments(text, min_chars):
        ids += (
            _build_encoding(ranks, r"[\s\S]+")
            if _LONG_TRAILING_WHITESPACE.match(segment)
            else encoding
        ).encode_ordinary(segment)
    return ids


def _build_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
