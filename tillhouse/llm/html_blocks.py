"""Parses a possibly malformed HTML page into blocks of visible text and the elements that enclose them."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum
from html.parser import HTMLParser

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that begin and end a block.
BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
# Elements without an end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the page text.
IGNORED_TAGS = set(
    "audio button canvas iframe noframes noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and ARIA roles that mark the boilerplate around an article.
FURNITURE = set(
    "alert alertdialog aside banner complementary contentinfo dialog footer menu menubar nav navigation search".split()
)
# Keywords in class names and ids that indicate boilerplate and main content, respectively.
BOILERPLATE_WORDS = set(
    """ad ads adv advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline comment
    comments consent cookie cookies copyright disclaimer discussion foot footer gdpr legal login masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo recommended related replies reply share sharing
    side sidebar signup social sponsor sponsored subscribe teaser toolbar topbar widget""".split()
)
CONTENT_WORDS = set("article content entry main post story".split())
# Boilerplate keywords that also appear on layout wrappers around the content, as in "content-sidebar-wrap".
SIDEBAR_WORDS = {"aside", "side", "sidebar"}

_STATE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Used to truncate character references: int() rejects thousands of digits, and eight already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

Purpose = Enum(
    "Purpose",
    "FURNITURE LIKELY_FURNITURE COLUMN HEADER ARTICLE MAIN LIKELY_CONTENT UNKNOWN",
)


@dataclass(frozen=True)
class Block:
    """Whitespace-normalized text, with its enclosing tag and the fraction of the text that is inside links."""

    text: str
    tag: str
    link_density: float


@dataclass(frozen=True)
class Region:
    """A block-level element spanning the blocks ``[start, end)``, with the role inferred from its markup."""

    tag: str
    purpose: Purpose
    start: int
    end: int


def parse_page(html: str) -> tuple[list[Block], list[Region]]:
    """Return the page's blocks in document order and its non-empty regions, children before parents."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.blocks, parser.regions


def _classify_element(tag: str, attributes: dict[str, str]) -> Purpose:
    tag_and_role = {tag, attributes.get("role", "").lower()}
    class_and_id = _STATE_CLASS.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    words = (
        set()
        if tag in ("html", "body")
        else {word.lower() for word in _NAME_WORD.findall(class_and_id)}
    )
    if "main" in tag_and_role:
        return Purpose.MAIN
    if tag_and_role & FURNITURE:
        return Purpose.FURNITURE
    if "form" in tag_and_role or (words & BOILERPLATE_WORDS) - SIDEBAR_WORDS:
        return Purpose.LIKELY_FURNITURE
    if words & SIDEBAR_WORDS:
        return Purpose.COLUMN if words - SIDEBAR_WORDS else Purpose.LIKELY_FURNITURE
    if "article" in tag_and_role:
        return Purpose.ARTICLE
    if "header" in tag_and_role | words:
        return Purpose.HEADER
    if words & CONTENT_WORDS or attributes.get("itemprop") == "articleBody":
        return Purpose.LIKELY_CONTENT
    return Purpose.UNKNOWN


@dataclass(frozen=True)
class _Element:
    """An open element. ``holder`` is the stack index of the nearest block-level element, which may be itself."""

    tag: str
    purpose: Purpose
    start: int
    holder: int
    silent: bool
    linked: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.regions: list[Region] = []
        self._open = [_Element("html", Purpose.UNKNOWN, 0, 0, False, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self._line_break()
        elif tag in BLOCK_TAGS:
            while (
                self._holder().tag == "p"
                or self._holder().tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self._holder().tag)
            self._end_block()
        if tag not in VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._open[-1].linked:
                self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat '<![' as the start of a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._pop()
        self._end_block()

    def _holder(self) -> _Element:
        return self._open[self._open[-1].holder]

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in HEADINGS:
            attributes.pop(
                "id", None
            )  # A heading's id just repeats its text, so exclude it from classification.
        parent = self._open[-1]
        role = _classify_element(tag, attributes)
        is_block = tag in BLOCK_TAGS
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        is_inline_boilerplate = (
            tag in ("span", "ins") and role is Purpose.LIKELY_FURNITURE and not in_code
        )
        skip_text = bool(
            parent.silent or tag in IGNORED_TAGS or is_hidden or is_inline_boilerplate
        )
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        block_depth = len(self._open) if is_block else parent.holder
        self._open.append(
            _Element(tag, role, len(self.blocks), block_depth, skip_text, in_link)
        )
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        element = self._open[-1]
        if element.tag in BLOCK_TAGS:
            self._end_block()
            if len(self.blocks) > element.start:
                self.regions.append(
                    Region(
                        element.tag, element.purpose, element.start, len(self.blocks)
                    )
                )
        self._open_tags[element.tag] -= 1
        return self._open.pop().tag

    def _line_break(self) -> None:
        """Treat a single line break as whitespace, and end the block on two consecutive ones."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            self.blocks.append(
                Block(
                    text,
                    self._holder().tag,
                    self._link_chars / (len(text) - len(words) + 1),
                )
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False
