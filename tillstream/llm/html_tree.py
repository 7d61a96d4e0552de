"""Fault-tolerant HTML parser that builds a tree of block elements and their text blocks."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from enum import Enum
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption summary address".split()
)

# HTML element categories.
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup hr main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_INNER_HEADER_TAGS = frozenset("h2 h3 h4 h5 h6 th thead".split())
_IMPLIED_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes, innermost first, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class/id/role keywords used to classify an element's role.
_TEXTLESS_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer disqus gdpr modal newsletter notice pager pagination popup promo "
    "recommended related replies reply respond responses share sharing signup social sponsor "
    "sponsored subscribe".split()
)
_LAYOUT_WORDS = frozenset(
    "aside foot footer form header masthead menu nav navbar navigation search side sidebar "
    "toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z]))[^>]*+>?"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Names such as "has-sidebar", "comments-open" or "tag-cookies" describe a state or a topic.
_MODIFIER_CLASS = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|\b[a-z]++[-_](?:enabled|free|open)\b"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


class ElementRole(Enum):
    """Role inferred from markup. `LAYOUT` often wraps the main content; `CLUTTER` rarely does."""

    UNKNOWN = 0
    CONTENT = 1
    LAYOUT = 2
    CLUTTER = 3
    HIDDEN = 4


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. Character and link counts include its descendants."""

    tag: str
    parent: "Element | None"
    purpose: ElementRole = ElementRole.UNKNOWN
    classes: str = ""
    children: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    points: float = 0.0

    @property
    def prose_chars(self) -> int:
        """Number of characters outside links."""
        return self.chars - self.link_chars

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text between two block boundaries."""

    element: Element
    text: str
    link_chars: int
    links: int


@dataclass
class Page:
    """Elements and text blocks in document order, so parents precede their children."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", None)])
    blocks: list[Block] = field(default_factory=list)

    def keep(self, blocks: list[Block]) -> None:
        """Replace the page's blocks and recompute each element's character and link counts."""
        self.blocks = blocks
        for element in self.elements:
            element.chars = element.link_chars = element.links = 0
        for block in blocks:
            block.element.chars += len(block.text)
            block.element.link_chars += block.link_chars
            block.element.links += block.links
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.links += element.links

    def within(self, roots: Iterable[Element]) -> set[Element]:
        """Return `roots` and all their descendants."""
        subtree = set(roots)
        for element in self.elements if subtree else ():
            if element.parent in subtree:
                subtree.add(element)
        return subtree


def parse_html(html: str) -> Page:
    """Parse the visible text of `html` into a `Page` in linear time."""
    builder, pos = _TreeBuilder(), 0
    html = _OVERLONG_CHAR_REF.sub("�", html.removeprefix("﻿"))
    while tag_match := _TAG.search(html, pos):
        builder.text(html[pos : tag_match.start()])
        pos = tag_match.end()
        tag = (tag_match[2] or "").lower()
        if not tag or tag in _IMPLIED_TAGS:
            continue
        if tag_match[1]:
            builder.end(tag)
        elif tag not in _NON_RENDERED_TAGS:
            builder.start(tag, tag_match[3])
        elif not tag_match[3].endswith("/"):
            end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                html, pos
            )
            pos = end_match.start() if end_match else len(html)
    builder.text(html[pos:])
    builder.end_block()
    builder.page.keep(builder.page.blocks)
    return builder.page


class _TreeBuilder:
    """Builds a `Page` from a stack of open elements, inferring missing end tags like a browser."""

    def __init__(self):
        self.page = Page()
        # Stack of (tag, block element containing its text, whether its text is skipped).
        self._open = [("body", self.page.elements[0], False)]
        self._open_count: Counter[tuple[str, Element | None]] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._links = 0
        self._in_link = self._after_break = False

    def text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1][2]:
            self._pieces.append(decoded := unescape(raw_text))
            self._after_break &= decoded.isspace()
            if self._in_link:
                self._link_chars += len(" ".join(decoded.split()))

    def start(self, tag: str, raw_attrs: str) -> None:
        is_block = _is_block(tag)
        if tag == "br":
            # A single <br> is whitespace; two in a row start a new paragraph.
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self.end("a")
        elif is_block:
            self.end_block()
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1][1].tag == implied_end_tag:
                    self.end(implied_end_tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and raw_attrs.endswith("/")
        ):
            return

        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        role = _classify_role(tag, attributes)
        _, element, skipped = self._open[-1]
        skipped |= role is ElementRole.HIDDEN or (
            role is ElementRole.CLUTTER and not is_block
        )
        if is_block:
            element.children += 1
            element = Element(tag, element, role, attributes.get("class", ""))
            self.page.elements.append(element)
        elif tag == "a" and "href" in attributes and not skipped:
            self._in_link = True
            self._links += 1
        self._open.append((tag, element, skipped))
        self._open_count[self._scoped(tag)] += 1

    def end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._open[-1][1].tag in HEADING_TAGS:
            tag = self._open[-1][1].tag
        if _is_block(tag):
            self.end_block()
        self._in_link &= tag != "a"
        closed_tag = None if self._open_count[self._scoped(tag)] else tag
        while closed_tag != tag:
            closed_tag = self._open[-1][0]
            self._open_count[self._scoped(closed_tag)] -= 1
            self._in_link &= closed_tag != "a"
            self._open.pop()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1][1]
            element.children += 1
            link_count = max(self._links, self._link_chars > 0)
            self.page.blocks.append(Block(element, text, self._link_chars, link_count))
        self._pieces.clear()
        self._link_chars = self._links = 0
        self._after_break = False

    def _scoped(self, tag: str) -> tuple[str, Element | None]:
        """Return the (tag, scope) key. Inline end tags only match within the current block."""
        return tag, (
            None if _is_block(tag) or tag in _TEXTLESS_TAGS else self._open[-1][1]
        )


def _is_block(tag: str) -> bool:
    """Return whether `tag` is a block tag or a custom tag with a known role, like `site-header`."""
    return tag in _BLOCK_TAGS or (
        "-" in tag and _classify_role(tag, {}) is not ElementRole.UNKNOWN
    )


def _classify_role(tag: str, attributes: dict[str, str]) -> ElementRole:
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if (
        tag in _TEXTLESS_TAGS
        or is_hidden
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return ElementRole.HIDDEN
    label_words = attributes.get("aria-label", "").lower().split()
    if tag in _BOILERPLATE_TAGS or (
        label_words and _BOILERPLATE_WORDS.issuperset(label_words)
    ):
        return ElementRole.CLUTTER
    words = set(tag.split("-"))
    # Avoid false matches: heading ids repeat the heading text, and syntax highlighters put
    # classes such as "comment" on inline elements.
    for name in (
        "class",
        "role",
        "itemprop",
        *(() if tag in HEADING_TAGS else ("id",)),
    ):
        if name in attributes:
            words.update(
                map(str.lower, _WORD.findall(_MODIFIER_CLASS.sub("", attributes[name])))
            )
    if tag not in _BLOCK_TAGS and "-" not in tag:
        words -= {"comment", "related"}
    if tag in _INNER_HEADER_TAGS:
        words.discard("header")
    if tag != "main" and words & _BOILERPLATE_WORDS:
        return ElementRole.CLUTTER
    if tag not in ("main", "article") and words & _LAYOUT_WORDS:
        return ElementRole.LAYOUT
    return ElementRole.CONTENT if words & _CONTENT_WORDS else ElementRole.UNKNOWN
