"""Extract the main text of web pages by labelling their text blocks with a minimum cut.

A linear classifier gives each block its log-odds of being content, which become edge capacities to
the source or sink. Additional edges connect blocks that are adjacent or close in the element tree.
The minimum cut then keeps a single link between two paragraphs but drops a list of links, even
though the classifier scores them the same.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName, as_column
from rosterlake.llm.html_blocks import Block, parse_blocks
from rosterlake.llm.min_cut import source_side
from rosterlake.llm.page_layout import Layout, find_container
from rosterlake.llm.workers import map_texts

_NOTICE = re.compile(
    r"©|all rights reserved|\b(?:uses?|accept) cookies|^advertisement$", re.I
)
_MAX_NOTICE_CHARS = 300
# Extra length adds no signal beyond this cap; user comments can be as long as any paragraph.
_FULL_PARAGRAPH_CHARS = 600
_CAPACITY_PER_LOG_ODD = 100
_FITTING_STEPS = 500


class Features(NamedTuple):
    """A block's feature vector, or the classifier's log-odds coefficient for each feature."""

    bias: float
    log_length: float
    link_share: float
    sentence: float
    headline: float
    notice: float
    furniture: float
    inside_article: float
    outside_declared_article: float
    outside_guessed_article: float


# Prior coefficients based on markup semantics, before any fitting.
_PRIOR = Features(
    bias=-1.0,
    log_length=0.6,
    link_share=-4.0,
    sentence=0.5,
    headline=2.0,
    notice=-2.0,
    furniture=-12.0,
    inside_article=3.0,
    outside_declared_article=-5.0,
    outside_guessed_article=-3.5,
)
_PRIOR_STRENGTH = 20


@dataclass(frozen=True)
class Weights:
    """Classifier coefficients and the penalties for labelling nearby blocks differently."""

    log_odds: Features = _PRIOR
    adjacent: float = 0.3
    siblings: float = 0.9
    cousins: float = 0.4


def fit_weights(
    pages: DataFrame, max_pages: int = 256, max_page_bytes: int = 1 << 17
) -> Weights:
    """Fit the classifier to a crawl using logistic regression regularized towards the prior.

    No manual labels are needed: they are derived from pages that declare their article, and each
    such page yields examples with and without that markup. Training samples up to `max_pages`
    distinct `html` values of at most `max_page_bytes` each. If none declares an article, the prior
    is returned.
    """
    page = pages["html"].cast("string")
    page_hash = F.xxhash64(pages["html"])
    sample = (
        pages.filter(F.pmod(page_hash, max(pages.count(), 1)) < 2 * max_pages)
        .filter(F.octet_length(page) <= max_page_bytes)
        .select(page_hash.alias("lot"), page.cast("binary").alias("page"))
        .distinct()
        .orderBy("lot")
        .take(max_pages)
    )
    examples = [
        pair
        for row in sample
        for pair in _extract_training_examples(row.page.decode(errors="replace"))
    ]
    if not examples:
        return Weights()
    features, labels = (
        np.array(column, float) for column in zip(*examples, strict=True)
    )
    coefs = np.array(_PRIOR)
    l2_penalty = _PRIOR_STRENGTH * np.eye(len(_PRIOR))
    # Using a global upper bound on the Hessian guarantees that each step improves the fit.
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + l2_penalty)
    for _ in range(_FITTING_STEPS):
        errors = (1 + np.tanh(features @ coefs / 2)) / 2 - labels
        coefs -= inv_hessian_bound @ (
            features.T @ errors + l2_penalty @ (coefs - _PRIOR)
        )
    return Weights(Features(*coefs.tolist()))


def main_text(page: ColumnOrName, weights: Weights = Weights()) -> Column:
    """Return the content blocks of a full HTML page in document order, joined by single spaces.

    Character references are decoded and whitespace is collapsed. The result is empty if the page
    is null or has no content. Malformed markup is parsed roughly as a browser would, and ties
    between labellings go to the one with less content. Each page is processed independently.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        raw_pages = pages.cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = [
            extract_text(raw_page.decode(errors="replace"), weights)
            for raw_page in raw_pages
        ]
        return pa.array(texts, pa.string())

    return map_texts(extract_batch, as_column(page), "string")


def extract_text(page: str, weights: Weights = Weights()) -> str:
    """Extract the main text from a single HTML page."""
    blocks, elements = parse_blocks(page.removeprefix("\ufeff"))
    layout = Layout(blocks, elements)
    logits = (
        sum(map(mul, _features(block, layout), weights.log_odds)) for block in blocks
    )
    labels = source_side(
        list(map(_capacity, logits)), _build_block_edges(blocks, layout, weights)
    )
    return " ".join(
        block.text for block, keep in zip(blocks, labels, strict=True) if keep
    )


def _features(block: Block, layout: Layout) -> Features:
    text = block.text
    in_article = block.element in layout.article
    return Features(
        bias=1,
        log_length=math.log1p(min(len(text), _FULL_PARAGRAPH_CHARS) / 6),
        link_share=block.link_share,
        sentence=text[-1] in ".!?…。",
        headline=block.element.box.tag == "h1",
        notice=len(text) <= _MAX_NOTICE_CHARS and _NOTICE.search(text) is not None,
        furniture=block.element in layout.furniture,
        inside_article=in_article,
        outside_declared_article=not in_article and layout.is_declared,
        outside_guessed_article=not in_article and not layout.is_declared,
    )


def _extract_training_examples(page: str) -> Iterator[tuple[Features, bool]]:
    blocks, elements = parse_blocks(page)
    layout = Layout(blocks, elements)
    if layout.is_declared:
        content = layout.article - layout.furniture
        for variant in (layout, Layout(blocks, elements, blind=True)):
            yield from (
                (_features(block, variant), block.element in content)
                for block in blocks
            )


def _build_block_edges(
    blocks: list[Block], layout: Layout, weights: Weights
) -> Iterator[tuple[int, int, int]]:
    """Connect each block to the previous one in the page, in its container, and one level up.

    Boilerplate (`furniture`) blocks are connected only to each other, so an ad neither splits an
    article nor biases it towards being dropped.
    """
    last_seen = {}
    for index, block in enumerate(blocks):
        container = find_container(block)
        scopes = (None, container, container.parent)
        costs = (weights.adjacent, weights.siblings, weights.cousins)
        for level, (scope, cost) in enumerate(zip(scopes, costs, strict=True)):
            key = (level, scope, block.element in layout.furniture)
            if key in last_seen:
                yield last_seen[key], index, _capacity(cost)
            last_seen[key] = index


def _capacity(log_odds: float) -> int:
    return round(log_odds * _CAPACITY_PER_LOG_ODD)
