"""Extract the main content of web pages using tag path ratios.

Article blocks share a few tag paths with long, punctuation-rich text, while menus and teasers have
separate paths with short text. Based on Wu et al., "Web News Extraction via Path Ratios" (2013).
Each page is processed independently, so no shuffle is required.
"""

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from flowsurge.llm.batches import batch_column
from flowsurge.llm.documents import sanitize_text
from flowsurge.llm.html_blocks import HEADINGS, Block, TagPath, extract_text_blocks

# Punctuation that ends a clause or sentence in Latin, CJK, Arabic and Indic scripts.
PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؛؟।]")
# Paths with a higher fraction of link text are treated as navigation.
MAX_LINK_DENSITY = 0.6
# The fraction of a region's score that is propagated to its parent and child regions.
NEIGHBOUR_WEIGHT = 0.18
# Score multiplier for paths outside the main section, if the page declares one.
OUTSIDE_PRIOR = 0.25
# Lower multiplier used when the main section has the top-scoring region after applying the prior,
# which confirms the page's markup.
OUTSIDE_WEIGHT = 0.001


def extract_main_text(pages_df: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``, one block per line in page order.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages produce an empty string. Paths with equal scores are kept or dropped
    together. Returns one row per input row and preserves the input columns.

    Args:
        pages_df: DataFrame with an ``html`` column.
        threshold: The minimum tag path score, as a fraction of the page's highest score.
    """

    def extract_batch(batch: pa.Array) -> list[str]:
        return [
            "\n".join(_select_content(extract_text_blocks(page), threshold))
            for page in batch.to_pylist()
        ]

    return pages_df.withColumn(
        "text", batch_column(extract_batch, "string", sanitize_text("html"))
    )


def _select_content(blocks: list[Block], threshold: float) -> list[str]:
    """Return the text of blocks whose paths meet the threshold, plus their preceding headings."""
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    raw_scores = {
        path: score
        for path, path_blocks in blocks_by_path.items()
        if (score := _score_path(path_blocks))
    }
    scores = _smooth_scores(
        raw_scores, _outside_weight({path: blocks_by_path[path] for path in raw_scores})
    )
    min_score = threshold * max(scores.values(), default=0)
    content, is_content = [], False
    for path, text, _ in reversed(blocks):
        is_content = (is_content and path.tag in HEADINGS) or (
            path in scores and scores[path] >= min_score
        )
        if is_content:
            content.append(text)
    return content[::-1]


def _score_path(blocks: list[Block]) -> float:
    """Score a tag path by its non-link text and punctuation per block, and by its block count."""
    text_length = sum(len(block.text) for block in blocks)
    link_length = sum(block.linked for block in blocks)
    if link_length > MAX_LINK_DENSITY * text_length:
        return 0.0
    punct_count = 1 + sum(len(PUNCTUATION.findall(block.text)) for block in blocks)
    text_ratio = (text_length - link_length) / len(blocks)
    punct_ratio = punct_count / len(blocks)
    return text_ratio * punct_ratio * len(blocks)


def _outside_weight(blocks_by_path: dict[TagPath, list[Block]]) -> float:
    """Return the weight for paths outside the declared main section, which may be just a teaser.

    Articles do not repeat their text, so blocks are deduplicated before regions inside and outside
    the main section are compared.
    """
    if not any(path.declared_main for path in blocks_by_path):
        return 1.0
    region_scores = defaultdict(float)
    for path, blocks in blocks_by_path.items():
        prior = 1.0 if path.declared_main else OUTSIDE_PRIOR
        region_scores[path.region] += prior * _score_path(list(set(blocks)))
    return (
        OUTSIDE_WEIGHT
        if max(region_scores, key=region_scores.get).declared_main
        else OUTSIDE_PRIOR
    )


def _smooth_scores(
    scores: dict[TagPath, float], outside_weight: float
) -> dict[TagPath, float]:
    """Smooth scores across nearby paths so that short lists within an article are retained."""
    weights = {path: 1.0 if path.declared_main else outside_weight for path in scores}
    region_scores = defaultdict(float)
    child_scores = defaultdict(float)
    for path, score in scores.items():
        region_scores[path.region] += weights[path] * score
        child_scores[_outer_region(path)] += weights[path] * score
    return {
        path: region_scores[path.region]
        + weights[path]
        * NEIGHBOUR_WEIGHT
        * (child_scores[path.region] + region_scores[_outer_region(path)])
        for path in scores
    }


def _outer_region(path: TagPath) -> TagPath | None:
    return path.region.parent and path.region.parent.region
