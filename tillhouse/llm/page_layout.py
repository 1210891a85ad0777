"""Locate a page's boilerplate and article regions from its markup."""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import replace
from enum import Enum
from itertools import accumulate, zip_longest

from tillhouse.llm.html_blocks import HEADINGS, Block, Purpose, Region

Zone = Enum("Zone", "FURNITURE ARTICLE UNKNOWN")

# An element qualifies as the article only if it contains the headline or this fraction of the page's content text.
ARTICLE_SHARE = 0.25
# Comment section headings in English, German, French and Spanish.
_COMMENT_HEADING = re.compile(
    r"(\d+ )?(readers?'? )?(comments?|replies|leave a (comment|reply)|kommentare?|commentaires?|comentarios?)"
    r"( ?\(\d+\))?:?",
    re.IGNORECASE,
)
# Text of the reply link that ends a user comment, in the same languages.
REPLY_LINKS = {"reply", "antworten", "répondre", "responder"}


def assign_zones(blocks: list[Block], regions: list[Region]) -> list[Zone]:
    """Return the zone of each block. If an article is found, everything outside it is boilerplate."""
    regions = _reclassify_articles(blocks, regions)
    boilerplate_mask = _coverage_mask(len(blocks), _find_boilerplate(blocks, regions))
    article_mask = _coverage_mask(
        len(blocks), _find_article_regions(blocks, regions, boilerplate_mask)
    )
    default_zone = Zone.UNKNOWN
    if any(article_mask):
        default_zone, article_start = Zone.FURNITURE, article_mask.index(True)
        has_headline = any(
            in_article and block.tag == "h1"
            for in_article, block in zip(article_mask, blocks)
        )
        if article_start and blocks[article_start - 1].tag == "h1" and not has_headline:
            article_mask[article_start - 1] = True
    return [
        (
            Zone.FURNITURE
            if is_boilerplate
            else Zone.ARTICLE if in_article else default_zone
        )
        for is_boilerplate, in_article in zip(boilerplate_mask, article_mask)
    ]


def count_shared_ancestors(num_blocks: int, regions: list[Region]) -> list[int]:
    """Count the ancestors each block shares with the previous block, with a final entry for the end of the page."""
    return _nesting_depths(
        num_blocks + 1,
        [
            (region.start + 1, region.end)
            for region in regions
            if region.end - region.start < num_blocks
        ],
    )


def _reclassify_articles(blocks: list[Block], regions: list[Region]) -> list[Region]:
    """Mark an ``<article>`` with a headline as the article regardless of class, and treat nested ones as comments."""
    count_headlines = _make_range_sum(block.tag == "h1" for block in blocks)
    body_length = _make_range_sum(
        0 if block.tag in HEADINGS else _non_link_length(block) for block in blocks
    )
    regions, outermost = list(regions), []
    for index, region in enumerate(regions):
        if region.tag != "article":
            continue
        nested = []
        while outermost and regions[outermost[-1]].start >= region.start:
            nested.append(outermost.pop())
        outermost.append(index)
        if count_headlines(region):
            regions[index] = replace(region, purpose=Purpose.ARTICLE)
        if body_length(region) > sum(
            body_length(regions[child_index]) for child_index in nested
        ):
            for child_index in nested:
                if not count_headlines(regions[child_index]):
                    regions[child_index] = replace(
                        regions[child_index], purpose=Purpose.FURNITURE
                    )
    return regions


def _find_boilerplate(blocks: list[Block], regions: list[Region]) -> list[Region]:
    """Find elements marked as boilerplate, excluding content wrappers such as a form around the whole page."""
    count_headlines = _make_range_sum(block.tag == "h1" for block in blocks)
    text_length = _make_range_sum(map(_non_link_length, blocks))
    page_length = sum(map(_non_link_length, blocks))
    explicit_content = [
        region
        for region in regions
        if region.purpose in (Purpose.ARTICLE, Purpose.MAIN)
    ]
    in_explicit_content = _coverage_mask(len(blocks), explicit_content)
    in_likely_content = _coverage_mask(
        len(blocks),
        [region for region in regions if region.purpose is Purpose.LIKELY_CONTENT],
    )
    count_links = _make_range_sum(map(_is_link, blocks))
    boilerplate = []
    last_content_start = -1
    last_likely_start = -1
    is_unmarked = not explicit_content and not any(
        block.tag == "h1" for block in blocks
    )
    for region in regions:
        if region.purpose is Purpose.LIKELY_CONTENT:
            last_likely_start = region.start
        elif region.purpose is Purpose.MAIN or (
            region.purpose is Purpose.ARTICLE and count_headlines(region)
        ):
            last_content_start = region.start
        elif region.start <= last_content_start:
            continue
        elif region.purpose in (Purpose.LIKELY_FURNITURE, Purpose.COLUMN):
            wraps_page = text_length(region) > page_length * (
                0.5 if count_headlines(region) else 0.9 if region.tag == "form" else 1
            )
            has_mixed_content = boilerplate and region.start <= min(
                last_likely_start, boilerplate[-1].start
            )
            is_layout_wrapper = (
                region.purpose is Purpose.COLUMN
                and has_mixed_content
                and (is_unmarked or count_headlines(region))
            )
            boilerplate += [] if wraps_page or is_layout_wrapper else [region]
        elif region.purpose is Purpose.HEADER:
            is_article_header = (
                in_likely_content[region.start]
                and count_headlines(region)
                and not count_links(region)
            )
            boilerplate += (
                []
                if in_explicit_content[region.start] or is_article_header
                else [region]
            )
        elif region.purpose is Purpose.FURNITURE:
            boilerplate.append(region)
    return (
        boilerplate
        + _find_comment_sections(blocks, regions)
        + _find_single_comments(blocks, regions)
    )


def _find_comment_sections(blocks: list[Block], regions: list[Region]) -> list[Region]:
    """Find the span from each comment heading to the end of the innermost element that extends past it."""
    heading_indices = [
        i
        for i, block in enumerate(blocks)
        if block.tag in HEADINGS and _COMMENT_HEADING.fullmatch(block.text)
    ]
    sections = []
    for region in regions:
        region_slice = slice(
            bisect_left(heading_indices, region.start),
            bisect_left(heading_indices, region.end - 1),
        )
        sections += [
            Region(region.tag, Purpose.FURNITURE, start, region.end)
            for start in heading_indices[region_slice]
        ]
        del heading_indices[region_slice]
    return sections


def _find_single_comments(blocks: list[Block], regions: list[Region]) -> list[Region]:
    """Find the innermost element with text that ends in each reply link, skipping those with an h1 or h2."""
    count_titles = _make_range_sum(block.tag in ("h1", "h2") for block in blocks)
    text_length = _make_range_sum(map(_non_link_length, blocks))
    innermost_by_end = {}
    for region in regions:
        if (
            _is_link(last_block := blocks[region.end - 1])
            and last_block.text.lower() in REPLY_LINKS
            and text_length(region)
        ):
            innermost_by_end.setdefault(region.end, region)
    return [
        region
        for region in innermost_by_end.values()
        if region.purpose is Purpose.UNKNOWN and not count_titles(region)
    ]


def _find_article_regions(
    blocks: list[Block], regions: list[Region], boilerplate_mask: list[bool]
) -> list[Region]:
    """Find article elements, falling back to the headline's innermost container, then elements marked as content."""
    lengths = [
        0 if is_boilerplate else _non_link_length(block)
        for block, is_boilerplate in zip(blocks, boilerplate_mask)
    ]
    count_headlines = _make_range_sum(
        block.tag == "h1" and not is_boilerplate
        for block, is_boilerplate in zip(blocks, boilerplate_mask)
    )
    body_length = _make_range_sum(
        0 if block.tag in HEADINGS else length for block, length in zip(blocks, lengths)
    )
    min_length = max(ARTICLE_SHARE * sum(lengths), 1)
    candidates = [region for region in regions if body_length(region) >= min_length]
    count_links = _make_range_sum(
        _is_link(block) and not is_boilerplate
        for block, is_boilerplate in zip(blocks, boilerplate_mask)
    )
    # An h1 directly followed by a navigation menu is the site name, not an article title.
    count_titles = _make_range_sum(
        block.tag == "h1"
        and not is_boilerplate
        and not (next_block and _is_link(next_block))
        for block, is_boilerplate, next_block in zip_longest(
            blocks, boilerplate_mask, blocks[1:]
        )
    )

    def is_article_container(region: Region) -> bool:
        wraps_page = region.end - region.start == len(blocks) and count_links(region)
        return (
            count_titles(region)
            and region.tag not in ("section", "header", "body", "html")
            and not wraps_page
        )

    return (
        [
            region
            for region in regions
            if region.purpose is Purpose.ARTICLE and count_headlines(region)
        ]
        or [region for region in candidates if region.purpose is Purpose.ARTICLE]
        or [region for region in candidates if is_article_container(region)][:1]
        or [region for region in regions if region.purpose is Purpose.MAIN]
        or [region for region in candidates if region.purpose is Purpose.LIKELY_CONTENT]
    )


def _is_link(block: Block) -> bool:
    return block.link_density > 0.6


def _non_link_length(block: Block) -> int:
    return round(len(block.text) * (1 - block.link_density))


def _make_range_sum(values: Iterable[int]) -> Callable[[Region], int]:
    """Return a function that sums per-block values over a region in constant time, using prefix sums."""
    prefix_sums = [0, *accumulate(values)]
    return lambda region: prefix_sums[region.end] - prefix_sums[region.start]


def _coverage_mask(size: int, regions: list[Region]) -> list[bool]:
    return [
        depth > 0
        for depth in _nesting_depths(
            size, [(region.start, region.end) for region in regions]
        )
    ]


def _nesting_depths(size: int, spans: list[tuple[int, int]]) -> list[int]:
    deltas = [0] * (size + 1)
    for start, end in spans:
        deltas[start] += 1
        deltas[end] -= 1
    return list(accumulate(deltas[:-1]))
