"""Interpolate n-gram probabilities by context-frequency bucket and fit the interpolation weights."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tallymill.llm.arrays import to_numpy

MAX_ORDER = 5
EVENT_SCHEMA = "bucket long, cell long, n long, sums array<double>"

EM_STEPS = 500
EM_TOLERANCE = 1e-5

# Counts span at most this many powers of two, so this is the number of buckets per context length.
_LOG2_BINS = 64


def estimate_probabilities(
    ngram_counts: Sequence[np.ndarray],
    context_counts: Sequence[np.ndarray],
    vocab_size: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probabilities under the uniform distribution and each n-gram order.

    The uniform distribution covers the vocabulary plus one entry shared by all out-of-vocabulary tokens.
    """
    buckets = np.zeros(len(ngram_counts[0]), np.int64)
    estimates = [np.full(len(buckets), 1 / (vocab_size + 1))]
    for order, (ngram_count, context_count) in enumerate(
        zip(ngram_counts, context_counts), start=1
    ):
        estimates.append(ngram_count / np.maximum(context_count, 1))
        buckets = np.where(
            context_count > 0,
            order * _LOG2_BINS + np.frexp(context_count)[1] - 1,
            buckets,
        )
    return buckets, estimates


def interpolate(
    buckets: np.ndarray, estimates: Sequence[np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Return each token's interpolated probability using its bucket's mixture weights."""
    return sum(
        order_weights[buckets] * probability
        for order_weights, probability in zip(weights.T, estimates)
    )


def summarize_events(buckets: np.ndarray, estimates: Sequence[np.ndarray]) -> pa.Table:
    """Aggregate held-out tokens into histogram cells, keyed by bucket and the log2 bin of each estimate.

    Each cell approximates its tokens by their mean estimates. The number of cells grows only logarithmically
    with corpus size, so a single pass over the corpus supports all expectation-maximization (EM) iterations.
    """
    cells = buckets
    for probability in estimates[1:]:
        cells = cells * _LOG2_BINS + np.where(
            probability > 0, 2 - np.frexp(probability)[1], 0
        )
    encoded = pa.array(cells).dictionary_encode()
    unique_cells = to_numpy(encoded.dictionary)
    cell_idx = to_numpy(encoded.indices).astype(np.intp)
    sums = np.column_stack(
        [np.bincount(cell_idx, probability) for probability in estimates]
    ).astype(float)
    return pa.table(
        {
            "bucket": unique_cells // _LOG2_BINS ** (len(estimates) - 1),
            "cell": unique_cells,
            "n": np.bincount(cell_idx),
            "sums": pa.FixedSizeListArray.from_arrays(
                sums.ravel(), len(estimates)
            ).cast(pa.list_(pa.float64())),
        }
    )


def learn_weights(events: DataFrame, order: int) -> np.ndarray:
    """Fit one row of mixture weights per bucket from summarized events. Buckets are fitted independently.

    Orders with an unseen context get zero weight. A bucket with no events falls back to the previous
    bucket's weights, or to uniform weights if it is the first bucket of its order.
    """
    sums = array(*(F.sum(col("sums")[idx]) for idx in range(order + 1)))
    cells = events.groupBy("bucket", "cell").agg(
        F.sum("n").alias("n"), sums.alias("sums")
    )
    fitted_weights = dict(
        cells.groupBy("bucket")
        .applyInArrow(_learn_bucket_weights, "bucket long, weights array<double>")
        .collect()
    )
    weights = np.zeros(((order + 1) * _LOG2_BINS, order + 1))
    for bucket, row in enumerate(weights):
        highest_order, count_bin = divmod(bucket, _LOG2_BINS)
        row[: highest_order + 1] = fitted_weights.get(
            bucket,
            (
                weights[bucket - 1, : highest_order + 1]
                if count_bin
                else 1 / (highest_order + 1)
            ),
        )
    return weights


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` with EM, weighting its rows by ``counts``.

    Add-one smoothing ensures that no weight is zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(EM_STEPS):
        expected_counts = weights * ((counts / (estimates @ weights)) @ estimates) + 1
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            break
    return weights


def _learn_bucket_weights(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by("cell")
    bucket = cells["bucket"][0].as_py()
    counts = to_numpy(cells["n"])
    means = (
        to_numpy(cells["sums"].combine_chunks().flatten()).reshape(len(counts), -1)
        / counts[:, None]
    )
    return pa.table(
        {
            "bucket": [bucket],
            "weights": [
                fit_mixture_weights(means[:, : bucket // _LOG2_BINS + 1], counts)
            ],
        }
    )
