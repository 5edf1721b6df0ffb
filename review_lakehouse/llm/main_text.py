"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line is scored by its ratio of non-link characters to tags. The ratios are Gaussian-smoothed, so that
a short line among long ones counts as content, then split into a dense and a sparse cluster. The dense
lines determine the content region, which is snapped to the boundaries of its containing element. This
recovers titles and short closing lines that a threshold alone cannot distinguish from menus.

Ratios also cannot distinguish an article from a long comment or notice, so lines that the markup
identifies as boilerplate are given a ratio of zero and are never returned.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from review_lakehouse.llm.expressions import sanitize_text
from review_lakehouse.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Line,
    MarkupHint,
    parse_html_lines,
)
from review_lakehouse.llm.workers import prepare_workers, iter_strings

# Score multiplier for the text under the page title.
_TITLE_BOOST = 5
# Minimum link density at which a line outside a paragraph or heading counts as a menu entry.
_MENU_SHARE = 0.7
# Captions that mark a block as boilerplate when they appear as its first line.
_BOILERPLATE_CAPTION_REGEX = re.compile(
    r"(?i)(\d+ |reader )?(comments?|replies|leave a reply|advertisement|related (articles|posts|stories))\W*\d*\W?"
)


def extract_main_text(
    pages: DataFrame, html: str = "html", smoothing: float = 1.0
) -> DataFrame:
    """Add a ``text`` column with the article's blocks in document order, one per line, without a shuffle.

    ``smoothing`` is the standard deviation of the Gaussian kernel, in lines. Null, empty and boilerplate-only
    pages produce an empty string. Malformed HTML is parsed on a best-effort basis. If two regions have the
    same score, the first is used.
    """
    prepare_workers(pages.sparkSession)

    @arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, smoothing) for page in iter_strings(column)], pa.string()
        )

    return pages.withColumn("text", extract(sanitize_text(html)))


def main_text(html: str, smoothing: float = 1.0) -> str:
    lines, blocks = parse_html_lines(html)
    char_counts = np.array([len(line.text) * (1 - line.linked_share) for line in lines])
    is_title = np.array([line.is_title for line in lines], dtype=bool)
    eligible = ~_boilerplate_mask(lines, blocks, char_counts, is_title)
    in_header = _line_mask(
        (block for block in blocks if block.mark is MarkupHint.HEADER), len(lines)
    )
    char_counts *= eligible & ~in_header
    char_counts *= _content_scope_mask(blocks, char_counts, is_title & eligible)
    if not char_counts.any():
        return ""

    ratios = np.log1p(char_counts / [max(1, line.tags) for line in lines])
    smoothed = gaussian_smooth(ratios, smoothing) * (ratios > 0)
    dense_chars = char_counts * (smoothed >= two_means_threshold(smoothed))
    region = _main_region_mask(
        lines, blocks, dense_chars, is_title & eligible & ~in_header, in_header
    )
    return "\n".join(
        line.text
        for line in _trim_boilerplate(list(compress(lines, region & eligible)))
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper 2-means cluster. A zero is appended so identical values all count as dense."""
    sorted_values = np.sort(np.append(values, 0))
    lower_sizes = np.arange(1, len(sorted_values))
    lower_sums = np.cumsum(sorted_values)[:-1]
    split_scores = (
        lower_sums**2 / lower_sizes
        + (sorted_values.sum() - lower_sums) ** 2 / lower_sizes[::-1]
    )
    return sorted_values[split_scores.argmax() + 1]


def _boilerplate_mask(
    lines: Sequence[Line],
    blocks: Sequence[Block],
    char_counts: np.ndarray,
    is_title: np.ndarray,
) -> np.ndarray:
    """Flag menus and blocks with boilerplate markup or captions, except article wrappers like ``has-sidebar``."""

    def has_boilerplate_caption(block: Block) -> bool:
        is_container = block.tag in ("div", "section") and block.start < block.end
        return is_container and bool(
            _BOILERPLATE_CAPTION_REGEX.fullmatch(lines[block.start].text)
        )

    flagged = [
        block
        for block in blocks
        if block.mark in (MarkupHint.FURNITURE, MarkupHint.SUSPECT)
        or has_boilerplate_caption(block)
    ]
    unflagged_chars = char_counts[~_line_mask(flagged, len(lines))].sum()
    main_ancestors = {
        ancestor
        for block in blocks
        if block.mark is MarkupHint.MAIN
        for ancestor in _self_and_ancestors(block)
    }

    def wraps_article(block: Block) -> bool:
        return block in main_ancestors or (
            is_title[block.span].any()
            and char_counts[block.span].sum() > unflagged_chars
        )

    boilerplate = (
        block
        for block in flagged
        if block.mark is MarkupHint.FURNITURE or not wraps_article(block)
    )
    is_menu = [
        line.linked_share >= _MENU_SHARE and line.block.tag not in PROSE_TAGS
        for line in lines
    ]
    return _line_mask(boilerplate, len(lines)) | np.array(is_menu, dtype=bool)


def _content_scope_mask(
    blocks: Sequence[Block], char_counts: np.ndarray, is_title: np.ndarray
) -> np.ndarray:
    """Select the lines of titled articles, falling back to main elements, a sole article, then the whole page."""
    candidates = [
        block
        for block in blocks
        if block.mark in (MarkupHint.ARTICLE, MarkupHint.MAIN)
        and char_counts[block.span].any()
    ]
    articles = [block for block in candidates if block.mark is MarkupHint.ARTICLE]
    titled_articles = [block for block in articles if is_title[block.span].any()]
    main_blocks = [block for block in candidates if block.mark is MarkupHint.MAIN]
    sole_article = articles if len(articles) == 1 and not is_title.any() else []
    return _line_mask(
        titled_articles or main_blocks or sole_article or blocks[:1], len(char_counts)
    )


def _main_region_mask(
    lines: Sequence[Line],
    blocks: Sequence[Block],
    dense_chars: np.ndarray,
    is_title: np.ndarray,
    in_header: np.ndarray,
) -> np.ndarray:
    """Select the lines of the element with the most dense text, its matching siblings and its title."""
    scores = Counter()
    for index in np.flatnonzero(dense_chars):
        scores[lines[index].block.container()] += dense_chars[index]
    for container in {
        line.block.container()
        for index in np.flatnonzero(is_title)
        for line in lines[index : index + 2]
    }:
        scores[container] *= _TITLE_BOOST
    best = max(scores, key=scores.get)

    article = next(
        (
            ancestor
            for ancestor in _self_and_ancestors(best)
            if ancestor.mark is MarkupHint.ARTICLE
        ),
        None,
    )
    sections = (
        [article]
        if article
        else [
            block
            for block in blocks
            if block is best or _are_sibling_sections(best, block)
        ]
    )
    region = _line_mask(sections, len(lines))
    if not article and not best.is_page() and not best.parent.is_page():
        region |= [
            line.block.tag in PROSE_TAGS and line.block.container() is best.parent
            for line in lines
        ]
    is_content_heading = np.array(
        [line.block.tag in HEADING_TAGS and not sections[0].is_page() for line in lines]
    )
    region &= ~in_header | is_content_heading
    if not any(line.is_title for line in compress(lines, region)):
        region[np.flatnonzero(is_title[: best.start])[-1:]] = True
    return region


def _trim_boilerplate(lines: Sequence[Line]) -> Sequence[Line]:
    """Trim leading and trailing non-article ``<div>`` lines as notices, if the text is mostly paragraphs."""
    content_indices = [
        index
        for index, line in enumerate(lines)
        if line.block.tag != "div"
        or MarkupHint.ARTICLE in (line.block.mark, line.block.parent.mark)
    ]
    mostly_prose = (
        sum(
            len(line.text) if line.block.tag in PROSE_TAGS else -len(line.text)
            for line in lines
        )
        > 0
    )
    return (
        lines[content_indices[0] : content_indices[-1] + 1]
        if mostly_prose and any(line.block.tag == "p" for line in lines)
        else lines
    )


def _are_sibling_sections(left: Block, right: Block) -> bool:
    """Check for siblings with the same tag and classes. Blocks without a class must be ``<section>`` elements."""
    is_match = (left.parent, left.tag, left.classes) == (
        right.parent,
        right.tag,
        right.classes,
    )
    return is_match and (left.tag == "section" or bool(left.classes))


def _self_and_ancestors(block: Block | None) -> Iterable[Block]:
    while block:
        yield block
        block = block.parent


def _line_mask(blocks: Iterable[Block], line_count: int) -> np.ndarray:
    mask = np.zeros(line_count, dtype=bool)
    for block in blocks:
        mask[block.span] = True
    return mask
