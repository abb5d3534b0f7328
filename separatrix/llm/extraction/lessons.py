"""Weakly labelled and synthetic training pages that need no manual annotation.

Pages with unambiguous markup are labelled heuristically. Such pages are rare and lack variety, so
their text is also placed in synthetic layouts with known labels. These layouts cover every kind of
boilerplate, including the misleading class names and teasers that break rule-based extraction.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from html import escape

from separatrix.llm.extraction.blocks import Block, collect_ancestors, leaf_blocks

LabelledPage = tuple[list[Block], list[bool]]

# Class names, roles and tags commonly used for page sections.
_NAVIGATION_NAMES = (
    "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar".split()
)
_PROMO_NAMES = (
    "ad ads advert advertisement adverts newsletter promo recommended related share sharing signup"
    " social sponsor sponsored subscribe widget"
).split()
_NOTICE_NAMES = "alert banner consent cookie cookies dialog gdpr login modal notice popup search".split()
_PERIPHERAL_NAMES = (
    "complementary contentinfo copyright footer masthead sidebar".split()
)
_COMMENT_NAMES = "comment comments discussion replies reply responses".split()
_BOILERPLATE_TAGS = "aside dialog footer form menu nav search".split()
_CONTENT_NAMES = "article content entry main post story".split()
_NEUTRAL_NAMES = "area block body box col container inner item list row section slot text wrap".split()
_MODIFIER_NAMES = "category has no open tag with".split()

BOILERPLATE_NAMES = [
    *_NAVIGATION_NAMES,
    *_PROMO_NAMES,
    *_NOTICE_NAMES,
    *_PERIPHERAL_NAMES,
    *_COMMENT_NAMES,
]
_AMBIGUOUS_NAMES = {
    *BOILERPLATE_NAMES,
    "header",
    *(f"<{tag}" for tag in _BOILERPLATE_TAGS),
}

# Private-use character prefixed to each content block and stripped after labelling.
_MARKER = "\ue000"


def infer_weak_labels(blocks: list[Block]) -> list[bool] | None:
    """Label the blocks inside the page's ``<article>`` element as content.

    Return ``None`` unless there is exactly one article, it contains an ``<h1>``, and no ambiguous
    name appears on it, its ancestors or its descendants.
    """
    elements = collect_ancestors(blocks)
    in_article = {None: False}
    ambiguous = {None: False}
    for element in elements:
        in_article[element] = in_article[element.parent] or element.tag == "article"
        ambiguous[element] = ambiguous[
            element.parent
        ] or not _AMBIGUOUS_NAMES.isdisjoint(element.names)
    tags = [element.tag for element in elements if in_article[element]]
    has_ambiguous_name = any(
        ambiguous[element] for element in elements if in_article[element]
    )
    if tags.count("article") != 1 or "h1" not in tags or has_ambiguous_name:
        return None
    return [in_article[block.element] for block in blocks]


class SyntheticPageGenerator:
    """Generates labelled pages with random layouts, using words from the given texts."""

    def __init__(self, texts: Sequence[str], seed: int):
        self.rng = random.Random(seed)
        self.words = " ".join(texts).replace(_MARKER, "").split() or list(
            map(str, range(999))
        )

    def lesson(self) -> LabelledPage:
        """Generate a page and return its blocks and their labels (``True`` for main content)."""
        blocks = leaf_blocks(self._page())
        labels = [block.text.startswith(_MARKER) for block in blocks]
        for block in blocks:
            block.text = block.text.removeprefix(_MARKER)
        return blocks, labels

    def _page(self) -> str:
        maybe, choice = self._maybe, self.rng.choice
        layout = choice(["article"] * 4 + ["main", "named", "bare"] * 2 + ["none"])
        if layout == "none":
            return self._several(
                3, lambda: choice([self._menu, self._notice, self._footer])()
            )
        if layout == "bare":
            content = self._box("div", self._box("div", self._story(0)))
            return self._box("div", self._links()) + content + maybe(0.7, self._stray)
        content = self._story(choice([0, 0.2, 0.5])) + maybe(0.2, self._comments)
        if layout != "main":
            names = [choice(_CONTENT_NAMES)] * (
                layout == "named" or choice([0, 1])
            ) + self._misleading()
            tag = choice(["div", "div", "section"]) if layout == "named" else layout
            content = self._box(tag, content, *names)
            content = maybe(0.2, self._insert) + content + maybe(0.3, self._comments)
        if layout == "main" or self.rng.random() < 0.4:
            content = self._box(
                "main", maybe(0.2, self._menu) + content + maybe(0.3, self._sidebar)
            )
        parts = maybe(0.2, self._sidebar), content, maybe(0.3, self._sidebar)
        body = maybe(0.15, self._teasers) + "".join(parts) + maybe(0.25, self._teasers)
        for _ in range(choice([0, 0, 1, 2])):
            body = self._box("div", body, *self._misleading())
        top = [
            maybe(0.5, part)
            for part in (self._header, self._menu, self._notice, self._insert)
        ]
        bottom = (
            maybe(0.3, self._stray),
            maybe(0.7, self._footer),
            maybe(0.2, self._notice),
        )
        page = (
            "".join(top) * choice([0, 1, 1])
            + body
            + "".join(bottom) * choice([0, 1, 1])
        )
        return self._box("form", page) if self.rng.random() < 0.15 else page

    def _story(self, insert_rate: float) -> str:
        title_tag = (
            self.rng.choice(["h1"] * 5 + ["h2"]) if self.rng.random() < 0.9 else None
        )
        title = self._leaf(title_tag, 10, _MARKER) if title_tag else ""
        if self.rng.random() < 0.2:
            title = self._box(self.rng.choice(["header", "div"]), title, "entry-header")
        title = self._maybe(insert_rate, self._insert) + title
        parts = [self._maybe(insert_rate, self._insert), self._paragraph(_MARKER)]
        for _ in range(self.rng.choice([0, 1, 2, 3, 5, 8, 14])):
            parts += [self._maybe(insert_rate, self._insert), self._story_part()]
        body = "".join(parts) + self._maybe(insert_rate, self._insert)
        wrapped = self._box("div", body, self.rng.choice(_CONTENT_NAMES))
        return title + self.rng.choice([body, body, wrapped])

    def _story_part(self) -> str:
        def make_nested_builder(outer: str, inner: str) -> Callable[[], str]:
            return lambda: self._box(
                outer, self._several(3, lambda: self._leaf(inner, 15, _MARKER))
            )

        def build_section() -> str:
            section_id = f"{self.rng.choice(BOILERPLATE_NAMES)}-{self.rng.choice(_NEUTRAL_NAMES)}"
            text = self._leaf("h2", 6, _MARKER) + self._several(
                3, lambda: self._paragraph(_MARKER)
            )
            return f'<section id="{section_id}">{text}</section>'

        def build_leaf() -> str:
            return self._leaf(
                self.rng.choice(["h2", "h3", "h4", "pre", "div", "p"]), 12, _MARKER
            )

        tag_pairs = [
            ("ul", "li"),
            ("ol", "li"),
            ("blockquote", "p"),
            ("figure", "figcaption"),
        ]
        builders = [
            build_section,
            build_leaf,
            build_leaf,
            *(make_nested_builder(*tags) for tags in tag_pairs),
        ]
        builders += [lambda: self._box("table", make_nested_builder("tr", "td")())]
        return (
            self.rng.choice(builders)()
            if self.rng.random() < 0.4
            else self._paragraph(_MARKER)
        )

    def _header(self) -> str:
        inner = self._leaf(self.rng.choice(["h1", "div", "p"]), 4) + self._maybe(
            0.5, self._links
        )
        return self._named(["header"], ["header", "masthead", "banner"], inner)

    def _menu(self) -> str:
        inner = self._maybe(0.2, self._stray) + self._links()
        return self._named(["nav", "nav", "menu"], _NAVIGATION_NAMES, inner)

    def _notice(self) -> str:
        return self._named(["dialog", "search", "form"], _NOTICE_NAMES, self._filling())

    def _insert(self) -> str:
        return self._named(
            ["aside", "form", "footer", "nav"], BOILERPLATE_NAMES, self._filling()
        )

    def _sidebar(self) -> str:
        return self._named(
            ["aside"], ["sidebar", "complementary", "widget"], self._filling()
        )

    def _footer(self) -> str:
        return self._named(
            ["footer"], ["footer", "contentinfo", "copyright"], self._filling()
        )

    def _comments(self) -> str:
        tag = self.rng.choice(["div", "article", "li"])
        names = self.rng.choice([[], ["comment"]])
        thread = self._several(5, lambda: self._box(tag, self._filling(), *names))
        heading = self._maybe(0.6, lambda: self._leaf(self.rng.choice(["h2", "h3"]), 3))
        return self._named([], _COMMENT_NAMES, heading + thread)

    def _teasers(self) -> str:
        def build_teaser() -> str:
            title = self.rng.choice(["<a href=/>{}</a>", "{}"]).format(self._text(8))
            heading = self._maybe(
                0.7, lambda: self._box(self.rng.choice(["h2", "h3"]), title)
            )
            names = self.rng.choice([[], [], ["teaser"], ["card"], ["post"]])
            return self._box("article", heading + self._leaf("p", 25), *names)

        return self._several(3, build_teaser)

    def _stray(self) -> str:
        fragments = [self._text(12), self._leaf("p", 8), self._links()]
        return self._box("div", self.rng.choice(fragments))

    def _filling(self) -> str:
        if self.rng.random() < 0.3:
            return self._text(40)
        heading = self._maybe(
            0.4, lambda: self._leaf(self.rng.choice(["h2", "h2", "h3", "h4"]), 5)
        )
        builders = [self._links, self._paragraph, self._paragraph]
        return heading + self._several(2, lambda: self.rng.choice(builders)())

    def _links(self) -> str:
        styles = [("ul", "<li><a href=/>{}</a></li>"), ("p", "<a href=/>{}</a> | ")]
        tag, item_template = self.rng.choice(styles)
        return self._box(
            tag, self._several(6, lambda: item_template.format(self._text(3)))
        )

    def _paragraph(self, marker: str = "") -> str:
        link = self._maybe(0.2, lambda: f" <a href=/>{self._text(6)}</a>")
        return self._box(
            "p", marker + self._text(self.rng.choice([15, 60, 150])) + link
        )

    def _misleading(self) -> list[str]:
        """Return zero or one class names that falsely suggest boilerplate, e.g. "has-sidebar"."""
        words = self.rng.choice(
            [*_MODIFIER_NAMES, *_CONTENT_NAMES, "", ""]
        ), self.rng.choice(BOILERPLATE_NAMES)
        return ["-".join(words)] * (self.rng.random() < 0.4)

    def _named(self, tags: Sequence[str], names: Sequence[str], inner: str) -> str:
        if tags and self.rng.random() < 0.35:
            return self._box(self.rng.choice(tags), inner)
        extra_names = self.rng.sample(_CONTENT_NAMES, self.rng.random() < 0.1)
        tag = self.rng.choice(["div", "div", "section", "ul" if "<" in inner else "p"])
        return self._box(tag, inner, *extra_names, self.rng.choice(names))

    def _box(self, tag: str, inner: str, *names: str) -> str:
        classes = " ".join(
            [*names, *self.rng.sample(_NEUTRAL_NAMES, self.rng.choice([0, 0, 0, 1, 2]))]
        )
        return (
            f'<{tag} class="{classes}">{inner}</{tag}>'
            if classes
            else f"<{tag}>{inner}</{tag}>"
        )

    def _leaf(self, tag: str, max_words: int, marker: str = "") -> str:
        return self._box(tag, marker + self._text(max_words))

    def _text(self, max_words: int) -> str:
        return escape(
            " ".join(self.rng.choices(self.words, k=self.rng.randint(1, max_words)))
        )

    def _several(self, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self.rng.randint(1, max_count)))

    def _maybe(self, probability: float, builder: Callable[[], str]) -> str:
        return builder() if self.rng.random() < probability else ""
