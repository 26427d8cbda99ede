"""Dictionary-encoded words for a batch of texts, so that string operations run once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallymill.llm.arrays import to_numpy

# A word is any run of characters other than ASCII whitespace. The pattern works in both Spark and Python.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: ``codes[bounds[i]:bounds[i + 1]]`` are the ``vocabulary`` indices of text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum integer or boolean values per text, given one value per word."""
        return np.diff(_prefix_sum(word_values)[self.bounds])

    def total_by_spelling(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum integer or boolean values over each text's words, given one value per vocabulary entry."""
        return self.total(to_numpy(vocab_values)[self.codes])

    def respell(self, replacements: pa.Array) -> "Words":
        """Replace each vocabulary entry with zero or more words and return the re-encoded texts."""
        tokens = split_words(replacements)
        codes = pa.LargeListArray.from_arrays(tokens.bounds, tokens.codes).take(
            self.codes
        )
        return Words(
            tokens.vocabulary,
            to_numpy(codes.flatten()),
            to_numpy(codes.offsets)[self.bounds],
        )


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into words matching ``WORD_PATTERN``."""
    tokens = pc.ascii_split_whitespace(texts)
    return _dictionary_encode(tokens, pc.not_equal(tokens.flatten(), ""))


def split_lines(texts: pa.Array) -> Words:
    """Split texts into non-blank lines, encoding each line as a single token."""
    lines = pc.split_pattern(texts, "\n")
    return _dictionary_encode(
        lines, pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    return np.fromiter(
        map(xxh3_64_intdigest, to_numpy(strings.cast(pa.large_binary()))),
        np.uint64,
        len(strings),
    )


def _dictionary_encode(tokens: pa.ListArray, mask: pa.BooleanArray) -> Words:
    encoded = tokens.flatten().filter(mask).dictionary_encode()
    bounds = _prefix_sum(to_numpy(mask))[to_numpy(tokens.offsets)]
    return Words(encoded.dictionary, to_numpy(encoded.indices), bounds)


def _prefix_sum(values: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(values, dtype=np.int64, include_initial=True)
