"""Extract a page's main content using text-to-tag ratios (Weninger, Hsu and Han 2010).

Per-line text-to-tag ratios are smoothed with a Gaussian kernel, and a k-means (k=2) threshold
separates content regions from boilerplate. Because smoothing blurs region boundaries, the regions
are then aligned to their containing element. This keeps short lines within the article and drops
adjacent boilerplate.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Line,
    Page,
)

_HEADLINE_BONUS = 3
_LINK_DENSITY_THRESHOLD = 0.7


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the ratios with a Gaussian kernel whose standard deviation is ``sigma`` lines."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius : radius + len(ratios)]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the upper k-means (k=2) cluster, with the lower centroid fixed at zero."""
    mask = values > 0
    while size := np.count_nonzero(mask):
        mask = values > values[mask].sum() / size / 2
        if np.count_nonzero(mask) == size:
            break
    return mask


def _iter_ancestors(block: Block | None) -> Iterator[Block]:
    while block:
        yield block
        block = block.parent


def _block_line_mask(page: Page, blocks: Iterable[Block]) -> np.ndarray:
    """Return a mask of the lines contained in any of the blocks."""
    depth = np.zeros(len(page.lines) + 1, int)
    for block in blocks:
        depth[block.first] += 1
        depth[block.stop] -= 1
    return depth.cumsum()[:-1] > 0


def _eligible_line_mask(page: Page, char_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that the markup does not exclude from the article.

    A block containing a headline and most of the page's text is treated as an article wrapper, even
    if it is marked as boilerplate. Headings in an article's header are kept.
    """
    is_headline = np.array([line.block.tag == "h1" for line in page.lines])
    half_chars = char_counts.sum() / 2

    def wraps_article(block: Block) -> bool:
        span = slice(block.first, block.stop)
        return (
            block.tag in ("body", "main")
            or is_headline[span].any()
            and char_counts[span].sum() > half_chars
        )

    boilerplate = [
        block
        for block in page.blocks
        if block.is_furniture and not wraps_article(block)
    ]
    in_article = _block_line_mask(
        page, (block for block in page.blocks if block.is_article)
    )
    is_article_heading = in_article & [
        line.block.tag in HEADING_TAGS for line in page.lines
    ]
    in_header = _block_line_mask(
        page, (block for block in boilerplate if block.is_header)
    )
    eligible = ~_block_line_mask(
        page, (block for block in boilerplate if not block.is_header)
    )
    eligible &= ~in_header | is_article_heading

    in_main = _block_line_mask(
        page, (block for block in page.blocks if block.tag == "main")
    )
    for semantic_mask in (in_main, in_article):
        candidates = eligible & semantic_mask
        if (candidates & is_headline).any() or 4 * char_counts[
            candidates
        ].sum() > char_counts[eligible].sum():
            eligible = candidates
    return eligible


def _find_container(line: Line) -> Block:
    """Return the line's nearest enclosing article or multi-line container."""
    for block in _iter_ancestors(line.block):
        if (
            block.is_article
            or block.tag in CONTAINER_TAGS
            and block.stop - block.first > 1
        ):
            break
    return block


def _find_article_span(
    page: Page,
    char_counts: np.ndarray,
    eligible: np.ndarray,
    content_indices: list[int],
) -> range:
    """Return the line range of the main content element, including its sections and headline."""
    headlines = [
        i for i, line in enumerate(page.lines) if line.block.tag == "h1" and eligible[i]
    ]
    scores: Counter[Block] = Counter()
    for i in content_indices:
        scores[_find_container(page.lines[i])] += char_counts[i]
    if headlines and (
        body_indices := [i for i in content_indices if i > headlines[-1]]
    ):
        scores[_find_container(page.lines[body_indices[0]])] *= _HEADLINE_BONUS
    best_block = max(scores, key=scores.get)

    if articles := [block for block in _iter_ancestors(best_block) if block.is_article]:
        sections = articles[-1:]
    elif best_block.style or best_block.tag == "section":
        siblings = (block for block in page.blocks if block.parent is best_block.parent)
        sections = [block for block in siblings if block.look == best_block.look]
    else:
        sections = [best_block]
    start, stop = sections[0].first, sections[-1].stop
    prior_headlines = [i for i in headlines if i < stop]
    if (
        prior_headlines
        and prior_headlines[-1] < start
        and np.count_nonzero(eligible[prior_headlines[-1] : start]) <= 3
    ):
        start = prior_headlines[-1]
    return range(start, stop)


def extract_article_text(html: str | None, sigma: float = 1.0) -> str:
    """Extract the article text from a single page, with one line per block."""
    page = Page(html or "")
    if not page.lines:
        return ""
    char_counts = np.array([len(line.text) - line.link_chars for line in page.lines])
    tag_counts = np.array([max(line.tags, 1) for line in page.lines])
    eligible = _eligible_line_mask(page, char_counts)
    in_region = (
        upper_cluster_mask(np.sqrt(smooth(eligible * char_counts / tag_counts, sigma)))
        & eligible
    )
    if not (content_indices := np.flatnonzero(in_region).tolist()):
        return ""

    span = _find_article_span(page, char_counts, eligible, content_indices)
    signatures = {page.lines[i].block.look for i in content_indices if i in span}

    def is_article_line(index: int) -> bool:
        line = page.lines[index]
        tag = line.block.tag
        if line.link_chars > _LINK_DENSITY_THRESHOLD * len(line.text):
            return (
                tag == "h1" or in_region[index] and (tag == "p" or tag in HEADING_TAGS)
            )
        return (
            line.block.look in signatures
            or tag in PROSE_TAGS
            or _find_container(line).is_article
        )

    return "\n".join(
        page.lines[i].text for i in span if eligible[i] and is_article_line(i)
    )


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Map each ``(page_id, url, html)`` row to ``(page_id, url, text, n_chars)`` without a shuffle.

    ``text`` is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts
    and reader comments. Character references are decoded, whitespace within a block is collapsed,
    and blocks are joined with newlines. ``sigma`` is the smoothing width in lines.

    Null HTML or a page without an article produces an empty string. Malformed markup is parsed on a
    best-effort basis, and text is never truncated. Rows are processed independently, and other
    columns are ignored.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(value.as_py(), sigma) for value in html], pa.string()
        )

    extracted = pages.select(
        "page_id", "url", extract_text_udf(F.make_valid_utf8("html")).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
