"""Order MinHash sketches of shingle sequences, and banded alignment to verify matches.

A text is represented as a sequence of shingles (word n-grams). If the longest common subsequence (LCS) of two
texts has length ``m``, their similarity is ``m / (len(a) + len(b) - m)``. This equals the Jaccard similarity
of their shingles when edits preserve order, and is lower when passages have been reordered.

The sketch follows Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit
distance" (2019). The alignment is Hyyrö's bit-parallel LCS algorithm (2004), restricted to a band.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.arrays import GOLDEN_GAMMA, find_run_starts, mix64
from tallymill.llm.words import hash_strings, split_words

# Working memory limits: cells per rank or incidence matrix, and rows per strip of the alignment band.
_MATRIX_CELLS = 2**21
_STRIP_ROWS = 256


def shingle_sequences(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the 32-bit hashes of each text's lowercased shingles. Even a short or empty text has one shingle."""
    words = split_words(texts)
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    for word_hashes in np.split(hashes, words.bounds[1:-1]):
        width = min(shingle_words, len(word_hashes))
        shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            shingles += word_hashes[offset : offset + len(shingles)]
            shingles *= GOLDEN_GAMMA
        yield (shingles >> 32).astype("<u4")


def hash_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index, so that repeated shingles in a text get distinct hashes."""
    sorted_keys = np.sort(
        shingles.astype(np.uint64) << 32 | np.arange(len(shingles), dtype=np.uint64)
    )
    values = sorted_keys >> 32
    occurrence_indices = np.arange(len(values)) - np.searchsorted(values, values)
    occurrence_keys = np.empty_like(sorted_keys)
    occurrence_keys[sorted_keys & 0xFFFFFFFF] = (
        values << 32 | occurrence_indices.astype(np.uint64)
    )
    return mix64(occurrence_keys)


def compute_sketches(
    shingles: np.ndarray, n_sketches: int, n_samples: int
) -> np.ndarray:
    """For each of ``n_sketches`` permutations, hash the ``n_samples`` smallest shingle occurrences in text order."""
    hashes = hash_occurrences(shingles)
    n_samples = min(n_samples, len(hashes))
    permutations = mix64(np.arange(n_sketches)) | 1
    batch_size = max(1, _MATRIX_CELLS // len(hashes))
    positions = [
        np.sort(
            np.argpartition(
                permutations[start : start + batch_size, None] * hashes, n_samples - 1
            )[:, :n_samples]
        )
        for start in range(0, n_sketches, batch_size)
    ]
    keys = permutations
    for sampled in hashes[np.concatenate(positions)].T:
        keys = (keys ^ keys >> 29) * GOLDEN_GAMMA + sampled
    return keys.view(np.int64)


def min_required_overlap(
    total_length: int | np.ndarray, threshold: float
) -> np.ndarray:
    """Return how many shingles two texts of combined length ``total_length`` must share to reach ``threshold``."""
    return np.ceil(total_length * (threshold / (1 + threshold)) - 1e-7)


def are_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether the similarity of two shingle sequences is at least ``threshold``. The check is exact."""
    min_overlap = int(min_required_overlap(len(a) + len(b), threshold))
    if min(len(a), len(b)) < min_overlap:
        return False
    # Drop shingles missing from the other text: they cannot match, and near-duplicates are mostly equal without them.
    a, b = a[_occurs_in(a, b)], b[_occurs_in(b, a)]
    min_length = min(len(a), len(b))
    if min_length < min_overlap:
        return False
    prefix_len = np.append(a[:min_length] != b[:min_length], True).argmax()
    suffix_len = min(
        np.append(a[::-1][:min_length] != b[::-1][:min_length], True).argmax(),
        min_length - prefix_len,
    )
    min_overlap -= int(prefix_len + suffix_len)
    return (
        min_overlap <= 0
        or banded_lcs_length(
            a[prefix_len : len(a) - suffix_len],
            b[prefix_len : len(b) - suffix_len],
            min_overlap,
        )
        >= min_overlap
    )


def banded_lcs_length(a: np.ndarray, b: np.ndarray, min_overlap: int) -> int:
    """Return the LCS length if it is at least ``min_overlap``, and otherwise some value below ``min_overlap``.

    Such an alignment skips few elements of either sequence, so only a band around the diagonal is computed.
    Each row of the band is an integer bit vector, in which a zero bit marks a column where the length increases.
    """
    prefix_lcs = left = right = row = 0
    for top in range(0, len(a), _STRIP_ROWS):
        strip = a[top : top + _STRIP_ROWS].tolist()
        n_dropped = max(0, top - (len(a) - min_overlap)) - left
        n_added = min(len(b), top + len(strip) + len(b) - min_overlap) - right
        row |= ((1 << n_added) - 1) << (right - left)
        prefix_lcs += n_dropped - (row & ((1 << n_dropped) - 1)).bit_count()
        row = row >> n_dropped
        left = left + n_dropped
        right = right + n_added

        window, window_mask = b[left:right], (1 << (right - left)) - 1
        match_masks = {
            x: int.from_bytes(np.packbits(window == x, bitorder="little"), "little")
            for x in {*strip}
        }
        for shingle in strip:
            matched = row & match_masks[shingle]
            row = ((row + matched) | (row - matched)) & window_mask
    return prefix_lcs + (right - left) - row.bit_count()


def find_spanning_edges(
    sequences: Sequence[np.ndarray], groups: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of similar pairs that merges all ``groups`` connected by any similar pair.

    Only texts that are still in different groups and share enough shingles are aligned.
    """
    groups = groups.copy()
    lengths = np.array([len(seq) for seq in sequences])
    is_candidate = np.triu(
        _count_shared_shingles(sequences)
        >= min_required_overlap(lengths[:, None] + lengths, threshold),
        1,
    )
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (groups != groups[i])):
            if groups[i] != groups[j] and are_similar(
                sequences[i], sequences[j], threshold
            ):
                groups[groups == groups[j]] = groups[i]
                yield i, j


def _occurs_in(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    sorted_reference = np.sort(reference)
    return (
        sorted_reference.take(np.searchsorted(sorted_reference, values), mode="clip")
        == values
    )


def _count_shared_shingles(sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Count shared shingle occurrences per pair of texts. Those in the same texts form one weighted matrix column."""
    hashes = np.concatenate([hash_occurrences(seq) for seq in sequences])
    order = np.argsort(hashes)
    text_ids = np.repeat(np.arange(len(sequences)), [len(seq) for seq in sequences])[
        order
    ]
    starts = find_run_starts(hashes[order])
    ends = np.append(starts[1:], len(text_ids))
    _, unique_runs, weights = np.unique(
        np.add.reduceat(mix64(text_ids), starts), return_index=True, return_counts=True
    )

    shared_counts = np.zeros((len(sequences), len(sequences)))
    batch_size = max(1, _MATRIX_CELLS // len(sequences))
    for offset in range(0, len(unique_runs), batch_size):
        incidence = np.zeros(
            (len(unique_runs[offset : offset + batch_size]), len(sequences))
        )
        for column, run in zip(incidence, unique_runs[offset:]):
            column[text_ids[starts[run] : ends[run]]] = 1
        shared_counts += (
            incidence.T * weights[offset : offset + batch_size]
        ) @ incidence
    return shared_counts
