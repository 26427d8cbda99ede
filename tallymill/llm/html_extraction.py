"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier estimates each block's log-odds of being content from its text features and DOM region.
The log-odds become the block's edge capacity from the source or to the sink. Adjacent blocks and
sibling blocks are connected by smoothness edges whose weights decrease with tree distance. The minimum
cut gives the labelling that best balances each block's score against those of its neighbours, so a
short line between paragraphs is kept and an isolated sentence in a menu is dropped.

The classifier needs no manual labels. It is weakly supervised, with labels derived from page markup.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, pmod, xxhash64

from tallymill.llm.batches import map_texts, flat_map_text_batches
from tallymill.llm.html_blocks import HEADING_TAGS, Block, split_blocks
from tallymill.llm.min_cut import find_source_side

# Block text features and their initial weights.
PRIOR_WEIGHTS = {
    "constant": -3.5,
    "log_length": 0.5,
    "linked_quarters": -1.0,
    "ends_sentence": 0.7,
    "is_paragraph": 1.0,
    "is_heading": 1.5,
    "has_notice": -2.5,
}

# L2 regularization strength toward the prior weights, to avoid overfitting a corpus with few templates.
PRIOR_STRENGTH = 0.1

# Log-odds offset per region, and the penalty for blocks outside the article on pages that have one.
REGION_LOG_ODDS = {
    "article": 4.0,
    "hinted": 2.0,
    "page": 0.0,
    "layout": -7.0,
    "furniture": -10.0,
}
OUTSIDE_ARTICLE_LOG_ODDS = -5.0

# Cap on the log-odds from text features, and floor for main-region blocks other than links, ads and cookie notices.
MAX_TEXT_LOG_ODDS = 4.0
MIN_LOG_ODDS = {"article": 2.5, "hinted": 1.0}

# Cost of assigning different labels to adjacent blocks under one parent, and to blocks that only share a parent.
ADJACENT_COST = 0.8
SIBLING_COST = 0.3

# Scale factor for converting log-odds to integer capacities.
_PRECISION = 100

_PARAGRAPH_TAGS = {"p", "blockquote", "pre"}
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|we use cookies|uses cookies|privacy policy|^advertisement$|^sponsored"
)

# Notices that sites inject into articles. Others, such as a copyright line, may be part of the article itself.
_AD_OR_COOKIE_PATTERN = re.compile(
    r"we use cookies|uses cookies|^advertisement$|^sponsored"
)


def train_classifier(pages: DataFrame, sample_pages: int = 10_000) -> np.ndarray:
    """Fit logistic regression weights on blocks whose markup identifies them as article or boilerplate.

    Training uses about ``sample_pages`` pages, sampled by a hash of their ``html``. Blocks are counted
    per feature combination, of which there are at most a few thousand. Returns ``PRIOR_WEIGHTS`` if
    there are no labelled blocks.
    """
    fraction = sample_pages / max(pages.count(), 1)
    sample = pages.select("html").filter(
        pmod(xxhash64("html"), lit(2**52)) < fraction * 2**52
    )
    counts = flat_map_text_batches(
        sample, _count_labeled_blocks, "features array<int>, is_content boolean, n long"
    )
    rows = sorted(counts.groupBy("features", "is_content").sum("n").collect())

    weights = prior = np.array([*PRIOR_WEIGHTS.values()])
    if rows:
        features, is_content, counts = (
            np.array(column, float) for column in zip(*rows)
        )
        sample_weights = counts / counts.sum()
        # Use an upper bound on the Hessian of the loss so that update steps cannot overshoot.
        hessian_bound = (
            features.T * sample_weights
        ) @ features / 4 + PRIOR_STRENGTH * np.eye(len(prior))
        for _ in range(200):
            errors = 1 / (1 + np.exp(-features @ weights)) - is_content
            gradient = features.T @ (sample_weights * errors) + PRIOR_STRENGTH * (
                weights - prior
            )
            weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights


def with_main_text(
    pages: DataFrame, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> DataFrame:
    """Add or replace ``text``, the main text of the full ``html``, and ``n_chars``, its length in code points.

    Content blocks are joined with single spaces in document order. The text is empty if the page is null
    or has no content blocks. Rows are processed independently, with no shuffle.
    """
    weights = [float(weight) for weight in weights]
    text = map_texts(
        lambda batch: [extract_main_text(page, weights) for page in batch.to_pylist()],
        "string",
        "html",
    )
    return pages.withColumns({"text": text, "n_chars": length(text).cast("long")})


def extract_main_text(
    page: str, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> str:
    """Return the joined text of the blocks that the minimum cut labels as content."""
    blocks = split_blocks(page)
    main_region = (
        "article"
        if any(block.place.region == "article" for block in blocks)
        else "hinted"
    )
    scaled_log_odds = [
        round(_PRECISION * _log_odds(block, weights, main_region)) for block in blocks
    ]
    edges = [
        (src, dst, round(_PRECISION * cost))
        for src, dst, cost in _build_smoothness_edges(blocks)
    ]
    return " ".join(
        block.text
        for block, is_content in zip(blocks, find_source_side(scaled_log_odds, edges))
        if is_content
    )


def _extract_features(block: Block) -> tuple[int, ...]:
    """Return the block's feature vector, in ``PRIOR_WEIGHTS`` order."""
    return (
        1,
        len(block.text).bit_length(),
        round(4 * block.link_share),
        int(block.text.rstrip("\"'”’»)").endswith((".", "!", "?", "。"))),
        int(block.place.tag in _PARAGRAPH_TAGS),
        int(block.place.tag in HEADING_TAGS),
        int(len(block.text) < 300 and bool(_NOTICE_PATTERN.search(block.text.lower()))),
    )


def _log_odds(block: Block, weights: Sequence[float], main_region: str) -> float:
    text_score = min(
        sum(weight * value for weight, value in zip(weights, _extract_features(block))),
        MAX_TEXT_LOG_ODDS,
    )
    region = block.place.region
    if region == main_region:
        is_link = (
            block.link_share > 0.75
            and block.place.tag not in HEADING_TAGS | _PARAGRAPH_TAGS
        )
        is_ad_or_cookie = (
            len(block.text) < 300
            and block.place.tag not in HEADING_TAGS
            and _AD_OR_COOKIE_PATTERN.search(block.text.lower())
        )
        return (
            text_score
            if is_link or is_ad_or_cookie
            else max(text_score + REGION_LOG_ODDS[region], MIN_LOG_ODDS[region])
        )
    is_outside_article = main_region == "article" and region in ("page", "hinted")
    return (
        text_score
        + REGION_LOG_ODDS[region]
        + is_outside_article * OUTSIDE_ARTICLE_LOG_ODDS
    )


def _build_smoothness_edges(
    blocks: Sequence[Block],
) -> Iterator[tuple[int, int, float]]:
    last_child = {}
    for idx, block in enumerate(blocks):
        if idx:
            yield idx - 1, idx, ADJACENT_COST * 2 / max(block.distance, 2)
        if block.place.parent in last_child:
            yield last_child[block.place.parent], idx, SIBLING_COST
        last_child[block.place.parent] = idx


def _count_labeled_blocks(pages: pa.Array) -> Iterator[dict]:
    blocks = (block for page in pages.to_pylist() for block in split_blocks(page))
    labeled_blocks = (
        block
        for block in blocks
        if block.place.region in ("article", "layout", "furniture")
    )
    counts = Counter(
        (_extract_features(block), block.place.region == "article")
        for block in labeled_blocks
    )
    yield {
        "features": [key[0] for key in counts],
        "is_content": [key[1] for key in counts],
        "n": [*counts.values()],
    }
