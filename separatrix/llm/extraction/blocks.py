"""Parse an HTML page into leaf text blocks, each linked to its element in the DOM tree."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

# HTML tag categories. Any element that is not block-level is inline and never ends a text block.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre search section"
    " summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``names`` holds its tag and the tokens of its class, role and id."""

    tag: str
    names: list[str] = field(default_factory=list)
    parent: Element | None = None
    # The nearest block-level ancestor of an inline element.
    box: Element | None = None
    is_unseen: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block-level boundaries, with the innermost element containing all of it."""

    text: str
    element: Element
    link_share: float

    @property
    def box(self) -> Element:
        """The enclosing block-level element."""
        return self.element.box or self.element

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.box.tag in _HEADINGS


def leaf_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    return parser.finish()


def collect_ancestors(blocks: list[Block]) -> list[Element]:
    """Return the elements that contain any of the blocks, with parents before children."""
    ancestors = {}
    for block in blocks:
        path, element = [], block.element
        while element and element not in ancestors:
            path.append(element)
            element = element.parent
        ancestors |= dict.fromkeys(reversed(path))
    return list(ancestors)


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current, self.blocks = Element(""), []
        self.open_elements = defaultdict(list)
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        # The element containing the block's text so far, and the one to use if more text follows.
        self.holder = self.wider_holder = None

    @property
    def box(self) -> Element:
        return self.current.box or self.current

    def handle_data(self, data: str) -> None:
        if not self.current.is_unseen:
            self.pieces.append(data)
            self.link_chars += len(data) * self.in_link
            if data and not data.isspace():
                self.holder = self.wider_holder = self.wider_holder or self.current

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            attributes = {name: value or "" for name, value in attrs}
            self._open(
                tag,
                _names(tag, attributes),
                tag in _IGNORED_TAGS or _is_hidden(attributes),
            )
            self.in_link |= tag == "a" and "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADINGS and self.box.tag in _HEADINGS:
            tag = self.box.tag
        if self.open_elements[tag]:
            element = self.open_elements[tag][-1]
            # An inline end tag does not close a nested block element, e.g. "<b><p>one</b> two".
            if element.box in (None, self.box) or element.is_unseen or "-" in tag:
                self._close(element)
        elif tag == "p":
            self._end_block()
        self.in_link &= tag != "a"

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> list[Block]:
        # Any unparsed input is either text or a truncated tag or comment.
        if not re.match(r"<[!/?a-zA-Z]", self.rawdata):
            self.handle_data(unescape(self.rawdata))
        self._end_block()
        return self.blocks

    def _open(self, tag: str, names: list[str], is_hidden: bool) -> None:
        is_hidden |= self.current.is_unseen
        if tag in _BLOCK_TAGS and not is_hidden:
            self._end_block()
            while self.box.tag == "p" or self.box.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self.box)
        block_ancestor = None if tag in _BLOCK_TAGS else self.box
        self.current = Element(tag, names, self.current, block_ancestor, is_hidden)
        self.open_elements[tag].append(self.current)

    def _close(self, outermost: Element) -> None:
        while self.current is not outermost.parent:
            element = self.open_elements[self.current.tag].pop()
            if not element.box and not element.is_unseen:
                self._end_block()
            if element is self.wider_holder:
                self.wider_holder = element.parent
            self.current = element.parent

    def _end_block(self) -> None:
        if self.holder:
            raw = "".join(self.pieces)
            text = " ".join(raw.split())
            self.blocks.append(Block(text, self.holder, self.link_chars / len(raw)))
        self.pieces, self.link_chars, self.holder, self.wider_holder = [], 0, None, None


def _names(tag: str, attributes: dict[str, str]) -> list[str]:
    if not attributes and "-" not in tag:
        return [f"<{tag}"]
    id_tokens = _NAME_TOKEN_PATTERN.findall(attributes.get("id", ""))
    # Heading and section ids repeat the title. Only the last token may indicate a section's type.
    id_tokens = (
        [] if tag in _HEADINGS else id_tokens[-1:] if tag == "section" else id_tokens
    )
    labels = attributes.get("class", ""), attributes.get("role", ""), tag * ("-" in tag)
    return [
        f"<{tag}",
        *map(str.lower, _NAME_TOKEN_PATTERN.findall(" ".join(labels)) + id_tokens),
    ]


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
