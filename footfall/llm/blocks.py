"""Parse a web page into leaf blocks: the runs of visible text between block-level tags."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag categories based on the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_LEVEL_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# A start tag closes an open tag from the first set, unless one from the second is open inside it.
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
    "body": ({"head"}, set()),
}
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits; a valid code point has at most seven.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds its class, id and role."""

    tag: str
    names: str
    parent: Element | None


@dataclass(slots=True)
class Block:
    """Text directly inside ``element``, with ``linked`` characters across ``links`` link fragments."""

    text: str
    linked: int
    links: int
    element: Element

    @property
    def prose(self) -> int:
        """The number of characters outside links."""
        return len(self.text) - self.linked


class Page(HTMLParser):
    """Lenient HTML parser that collects ``title``, ``blocks`` and ``elements`` in document order.

    Character references are decoded, and a whitespace run or line break collapses to one space.
    Two consecutive line breaks end a block. Scripts, styles, comments, form controls and hidden
    elements produce no text. Missing end tags are inferred, and unmatched ones are ignored.
    """

    def __init__(self, html: str):
        super().__init__()
        self.title = ""
        self.blocks: list[Block] = []
        self.elements = [Element("", "", None)]
        # Stack of open tags: (tag name, element that owns its text, whether the text is visible).
        self._open = [("", self.elements[0], True)]
        self._depths: dict[str, list[int]] = {}
        # Current block state: text fragments, link fragment lengths and trailing line break count.
        self._pieces: list[str] = []
        self._links: list[int] = []
        self._breaks = 0
        self.feed(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", html))
        # Flush any buffered text, but discard a truncated tag or comment.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
            self._close_innermost({"p"}, _NON_CONTENT_TAGS)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close_innermost(*_IMPLICIT_CLOSE_RULES[tag])
        if tag == "br":
            self._break_line()
        if tag in _VOID_TAGS:
            return
        _, element, visible = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_LEVEL_TAGS:
            names = " ".join(
                attributes[name]
                for name in ("class", "id", "role")
                if name in attributes
            )
            effective_tag = (
                attributes["role"]
                if attributes.get("role") in ("article", "main")
                else tag
            )
            self.elements.append(element := Element(effective_tag, names, element))
        hidden = "hidden" in attributes or (
            "style" in attributes and _INVISIBLE_STYLE.search(attributes["style"])
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            (tag, element, visible and not hidden and tag not in _NON_CONTENT_TAGS)
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in self._depths:
            self._close_from(self._depths[tag][-1])
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        tag, _, visible = self._open[-1]
        if visible:
            self._pieces.append(data)
            if not data.isspace():
                self._breaks = 0
            if "a" in self._depths:
                self._links.append(len(data.strip()))
        elif tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(start, report)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is unused and adds significant parsing time."""
        return end

    def _break_line(self) -> None:
        self._pieces.append(" ")
        self._breaks += 1
        if self._breaks > 1:
            self._end_block()

    def _end_block(self) -> None:
        if self._pieces and self._open[-1][2]:
            if text := " ".join("".join(self._pieces).split()):
                link_length = min(sum(self._links), len(text))
                self.blocks.append(
                    Block(text, link_length, len(self._links), self._open[-1][1])
                )
            self._pieces.clear()
            self._links.clear()
            self._breaks = 0

    def _close_innermost(self, tags: set[str], scope_tags: set[str]) -> None:
        if (depth := self._innermost(tags)) and depth > self._innermost(scope_tags):
            self._close_from(depth)

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags & self._depths.keys()), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open[-1][0]
            if tag in _BLOCK_LEVEL_TAGS:
                self._end_block()
            self._open.pop()
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
