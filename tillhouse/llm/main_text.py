"""Extract the main text of web pages with two-pass block classification (Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop word density. In the second pass,
undecided blocks inherit the label of their nearest good or bad neighbours. If the neighbours disagree, the one that
shares the deepest common ancestor with the block takes precedence.

The markup serves as a prior. Elements marked as boilerplate are dropped, since notices and comments read like prose.
Inside a marked article, low stop word density only leaves a block undecided, and the article boundaries count as good
neighbours, so that tables, code and very short articles are retained.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.columns import sanitize_text, with_arrow_columns
from tillhouse.llm.html_blocks import HEADINGS, Block, parse_page
from tillhouse.llm.page_layout import Zone, count_shared_ancestors, assign_zones

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be been but by can for from had has have he her his how i if in into is
    it its more no not of on one or our out she so than that the their there they this to up was we were what when
    which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat im ist mit nach nicht sich
    sie sind und von war wie wird zu
    à au aux avec ce dans de du elle en est et il la le les mais ne nous par pas plus pour que qui se son sont sur un
    une
    al como con del el las lo los más para pero por su sus una y""".split()
)

# Copyright and cookie notice phrases, and advert labels, in the same languages.
NOTICE_PHRASES = (
    *(
        "all rights reserved",
        "alle rechte vorbehalten",
        "tous droits réservés",
        "todos los derechos reservados",
    ),
    *(
        "we use cookies",
        "site uses cookies",
        "verwendet cookies",
        "utilise des cookies",
        "utiliza cookies",
    ),
)
ADVERT_LABELS = {
    "advertisement",
    "sponsored",
    "anzeige",
    "werbung",
    "publicité",
    "publicidad",
}
_SENTENCE_END = re.compile(r"[.!?…。！？][\"'”»)]?$")

Label = Enum("Label", "GOOD NEAR_GOOD SHORT BAD")


class _Neighbour(NamedTuple):
    """A good or bad neighbour's label, and the number of ancestors it shares with the current block (``bond``)."""

    label: Label
    bond: int


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.6
    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block, in_article: bool) -> Label:
        """Classify a block independently of its neighbours (first pass)."""
        link_density_limit = (
            self.max_link_density_in_article if in_article else self.max_link_density
        )
        if block.link_density > link_density_limit and not (
            in_article and block.tag == "h1"
        ):
            return Label.BAD
        text = block.text.lower()
        if text in ADVERT_LABELS and block.tag not in HEADINGS:
            return Label.BAD
        if not in_article and (
            "©" in text or any(phrase in text for phrase in NOTICE_PHRASES)
        ):
            return Label.BAD
        if len(block.text) < self.short_length or block.tag in HEADINGS:
            return Label.SHORT
        words = [word.strip(".,;:!?\"'()") for word in text.split()]
        density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if density >= self.many_stop_words and len(block.text) >= self.long_length:
            return Label.GOOD
        if density >= self.few_stop_words:
            return Label.NEAR_GOOD
        may_be_prose = _is_sentence(block) and (
            density > 0 or len(block.text) < self.long_length
        )
        return Label.SHORT if in_article or may_be_prose else Label.BAD


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column containing each page's good blocks, joined by blank lines.

    The whole page is parsed, however long or malformed. Character references are decoded, and whitespace within a
    block is collapsed to one space. Null, empty and boilerplate-only pages produce an empty string. All rows are
    preserved, and no shuffle is required.
    """
    return with_arrow_columns(
        pages, sanitize_text(html_col), "text string", partial(_extract_batch, rules)
    )


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page."""
    blocks, regions = parse_page(html)
    zones = assign_zones(blocks, regions)
    in_article = Zone.ARTICLE in zones
    if in_article:
        blocks = [block for block, zone in zip(blocks, zones) if zone is Zone.ARTICLE]
        labels = [rules.label(block, True) for block in blocks]
    else:
        labels = [
            Label.BAD if zone is Zone.FURNITURE else rules.label(b, False)
            for b, zone in zip(blocks, zones)
        ]
    final_labels = inherit_labels(
        blocks,
        labels,
        count_shared_ancestors(len(blocks), [] if in_article else regions),
        in_article,
    )
    return "\n\n".join(
        block.text for block, label in zip(blocks, final_labels) if label is Label.GOOD
    )


def inherit_labels(
    blocks: Sequence[Block],
    labels: Sequence[Label],
    shared_ancestors: Sequence[int],
    in_article: bool,
) -> list[Label]:
    """Resolve every label to good or bad (second pass). ``shared_ancestors`` comes from ``count_shared_ancestors``."""
    labels, boundary_label = _ensure_good_block(blocks, labels), (
        Label.GOOD if in_article else Label.BAD
    )
    for index, neighbour_pair in enumerate(
        _nearest_labelled_neighbours(labels, shared_ancestors, boundary_label)
    ):
        if labels[index] is Label.NEAR_GOOD:
            labels[index] = (
                Label.GOOD
                if any(neighbour.label is Label.GOOD for neighbour in neighbour_pair)
                else boundary_label
            )

    def resolve_short_block(
        block: Block, before: _Neighbour, after: _Neighbour, next_label: Label
    ) -> Label:
        is_lead_in = block.tag in HEADINGS or block.text.endswith(":")
        if before.label is after.label:
            return before.label
        if in_article:
            return (
                Label.BAD
                if is_lead_in and block.tag != "h1" and next_label is Label.BAD
                else Label.GOOD
            )
        # At a content boundary, a heading takes the label of what follows it, and a short sentence counts as content.
        if is_lead_in:
            return after.label
        if before.bond != after.bond:
            return max(before, after, key=lambda neighbour: neighbour.bond).label
        return Label.GOOD if _is_sentence(block) else Label.BAD

    neighbours = _nearest_labelled_neighbours(labels, shared_ancestors, boundary_label)
    return [
        (
            resolve_short_block(block, *neighbour_pair, next_label)
            if label is Label.SHORT
            else label
        )
        for block, label, neighbour_pair, next_label in zip(
            blocks, labels, neighbours, [*labels[1:], boundary_label]
        )
    ]


def _ensure_good_block(blocks: Sequence[Block], labels: Sequence[Label]) -> list[Label]:
    """If no block is good, promote the near-good blocks, falling back to the headline, then the longest sentence."""
    if Label.GOOD in labels:
        return list(labels)
    short_indices = [
        index for index, label in enumerate(labels) if label is Label.SHORT
    ]
    promoted_indices = set(
        [index for index, label in enumerate(labels) if label is Label.NEAR_GOOD]
        or [index for index in short_indices if blocks[index].tag == "h1"]
        or sorted(
            (i for i in short_indices if _is_sentence(blocks[i])),
            key=lambda i: -len(blocks[i].text),
        )[:1]
    )
    return [
        Label.GOOD if index in promoted_indices else label
        for index, label in enumerate(labels)
    ]


def _nearest_labelled_neighbours(
    labels: Sequence[Label], shared_ancestors: Sequence[int], boundary_label: Label
) -> list[tuple[_Neighbour, _Neighbour]]:
    """Return the nearest good or bad neighbour before and after each block."""

    def forward_fill(
        ordered_labels: Sequence[Label], ancestor_counts: Sequence[int]
    ) -> list[_Neighbour]:
        neighbours = []
        last_label = boundary_label
        min_shared = inf
        for label, ancestor_count in zip(ordered_labels, ancestor_counts):
            neighbours.append(
                _Neighbour(last_label, min_shared := min(min_shared, ancestor_count))
            )
            if label in (Label.GOOD, Label.BAD):
                last_label, min_shared = label, inf
        return neighbours

    return list(
        zip(
            forward_fill(labels, shared_ancestors),
            forward_fill(labels[::-1], shared_ancestors[::-1])[::-1],
        )
    )


def _is_sentence(block: Block) -> bool:
    return block.tag == "p" and bool(_SENTENCE_END.search(block.text[-2:]))


def _extract_batch(rules: BlockRules, pages: pa.Array) -> tuple[list[str]]:
    return ([main_text(html, rules) for html in pages.to_pylist()],)
