"""Parse a page's visible text into lines, one per block, using the standard library's HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from html.parser import HTMLParser
from itertools import takewhile

# HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p pre blockquote figcaption caption".split())
_CONTENT_TAGS = PROSE_TAGS | frozenset(
    "ul ol li dl dt dd figure hgroup details summary address".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu aside footer dialog search".split())
_BLOCK_TAGS = (_CONTENT_TAGS | _BOILERPLATE_TAGS).union(
    "html body main article section header div center form fieldset table thead tbody tfoot tr td th br hr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video select textarea button".split()
)
# Maps each start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    cookie cookies consent gdpr notice notification alert alertdialog dialog popup modal overlay paywall
    newsletter subscribe signup login search share sharing social related recommended recommendations teaser
    nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs pagination pager skip masthead
    sidebar side aside rail widget complementary footer foot contentinfo copyright legal
    comment comments reply replies responses discussion disqus""".split()
)
_NAME_WORD_REGEX = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_REGEX = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHARREF_REGEX = re.compile(r"&#[0-9]{100,};?")


class MarkupHint(Enum):
    """An element's role as inferred from its markup. ``SUSPECT`` may be boilerplate or a whole-page wrapper."""

    NONE = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    SUSPECT = auto()
    FURNITURE = auto()


@dataclass(eq=False, slots=True)
class Block:
    """A block element spanning the lines from ``start`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    classes: str
    mark: MarkupHint
    parent: "Block | None"
    start: int
    end: int = 0

    @property
    def span(self) -> slice:
        return slice(self.start, self.end)

    def container(self) -> "Block":
        """Return the container that this block's own lines belong to: the block itself or an ancestor."""
        block = self
        if (
            block.tag == "div"
            and block.end - block.start == 1
            and not block.parent.is_page()
        ):
            block = block.parent
        while block.tag in _CONTENT_TAGS:
            block = block.parent
        return block

    def is_page(self) -> bool:
        return self.tag in ("html", "body")


@dataclass(slots=True)
class Line:
    """A line of visible text. ``tags`` counts the start tags seen since the end of the previous line.

    ``is_title`` is true for an ``<h1>``, or any other heading whose text appears in the page's ``<title>``.
    """

    text: str
    linked_share: float
    tags: int
    block: Block
    is_title: bool


def parse_html_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return lines and blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHARREF_REGEX.sub("�", html))
    parser.close()
    return parser.lines, parser.blocks


@dataclass(slots=True)
class _OpenElement:
    tag: str
    block: Block
    unread: bool
    linked: bool


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.blocks = [Block("html", "", MarkupHint.NONE, None, 0)]
        self._open = [_OpenElement("", self.blocks[0], False, False)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._title = ""
        self._tags = self._chars = self._linked_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            if not self._open[-1].unread:
                self._end_line()
            while self._is_ended_by(tag):
                self.handle_endtag(self._open[-1].block.tag)
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        hint = _classify_element(tag, attributes)
        block = parent.block
        skip_text = parent.unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            block = Block(
                tag, attributes.get("class", ""), hint, parent.block, len(self.lines)
            )
            self.blocks.append(block)
        elif hint is MarkupHint.SUSPECT and not (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            skip_text = True
        self._open.append(
            _OpenElement(
                tag,
                block,
                skip_text,
                parent.linked or (tag == "a" and "href" in attributes),
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag] and not self._is_misnested(tag):
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._parts.append(data)
            char_count = len(data.strip())
            self._chars += char_count
            self._linked_chars += char_count * self._open[-1].linked
        elif self._open[-1].tag == "title" and not self._title:
            self._title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, since the base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close_innermost()
        self._end_line()
        self.blocks[0].end = len(self.lines)

    def _is_ended_by(self, tag: str) -> bool:
        current = self._open[-1].block.tag
        return current in _IMPLIED_END_TAGS.get(tag, ()) or (
            current == "p" and tag != "br" and not self._is_embedded()
        )

    def _is_misnested(self, tag: str) -> bool:
        """Detect a misnested inline end tag, as in ``<b><p>text</b>``, which must not close the blocks inside it."""
        current = self._open[-1]
        if tag in _BLOCK_TAGS or tag == "a" or current.unread:
            return False
        open_in_block = takewhile(
            lambda element: element.block is current.block, reversed(self._open)
        )
        return all(element.tag != tag for element in open_in_block)

    def _is_embedded(self) -> bool:
        return self._open[-1].unread and any(
            self._open_tags[tag] for tag in _SKIPPED_TAGS
        )

    def _close_innermost(self) -> str:
        element = self._open[-1]
        if element.tag in _BLOCK_TAGS:
            if not element.unread:
                self._end_line()
            element.block.end = len(self.lines)
        self._open_tags[element.tag] -= 1
        return self._open.pop().tag

    def _end_line(self) -> None:
        if self._chars:
            text = " ".join("".join(self._parts).split())
            block = self._open[-1].block
            is_title = block.tag == "h1" or (
                block.tag in HEADING_TAGS and text in self._title
            )
            self.lines.append(
                Line(
                    text, self._linked_chars / self._chars, self._tags, block, is_title
                )
            )
            self._tags = self._chars = self._linked_chars = 0
        self._parts.clear()


def _classify_element(tag: str, attributes: dict[str, str]) -> MarkupHint:
    role = attributes.get("role", "")
    if tag in _BOILERPLATE_TAGS:
        return MarkupHint.FURNITURE
    if "main" in (tag, role):
        return MarkupHint.MAIN
    if tag in HEADING_TAGS or tag in ("html", "body"):
        return MarkupHint.NONE
    attribute_text = f"{attributes.get('class', '')} {attributes.get('id', '')} {role}"
    words = {word.lower() for word in _NAME_WORD_REGEX.findall(attribute_text)}
    if tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS):
        return MarkupHint.SUSPECT
    if tag == "header" or "header" in words:
        return MarkupHint.HEADER
    return MarkupHint.ARTICLE if "article" in (tag, role) else MarkupHint.NONE


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or (
        "style" in attributes and bool(_HIDDEN_STYLE_REGEX.search(attributes["style"]))
    )
