"""Parse HTML into a tree of block elements, classified as content or boilerplate from their markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum

from xxhash import xxh3_64_intdigest

from airshed.llm.markup import (
    BLOCK_TAGS,
    parse_attributes,
    block_text,
    iter_html_tokens,
)

ROOT = 0

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags used for body text rather than page layout.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr ul".split()
)

# Siblings with these tags serve different purposes depending on position. Other siblings are treated as repeats.
_POSITIONAL_TAGS = frozenset("center div ol section table td ul".split())

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
_NODELESS_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)

# Controls and embedded objects, whose text is not part of the surrounding sentence.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)

# Tags, ARIA roles and class/id keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_DISCUSSION_KEYWORDS = frozenset(
    "comment commentlist comments recommended related replies reply respond".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies copyright "
    "disclaimer footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_KEYWORDS = frozenset("article entry post story".split())

# Modifier classes like "has-comments" or "tag-menu" describe a property of an element, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"\s(?:class|id|role|style|hidden)\b", re.IGNORECASE
)


class Role(IntEnum):
    """Semantic role inferred from an element's markup. `FURNITURE` means boilerplate."""

    UNSTATED = 0
    MAIN = 1
    ARTICLE = 2
    # Ambiguous: a form, or an element with a class like "sidebar-left", may also wrap the whole page.
    LIKELY_FURNITURE = 3
    FURNITURE = 4


_CONTENT_ROLES = {"main": Role.MAIN, "article": Role.ARTICLE}


@dataclass(eq=False)
class Element:
    """A block element. `node` is a hash of its path from the root, so it is stable across pages with the same layout.

    `region` indicates whether the element is inside a declared article or, failing that, the page's main content.
    """

    tag: str
    label: str
    role: Role
    parent: "Element | None"
    node: int
    region: Role = Role.UNSTATED
    child_labels: list[str] = field(default_factory=list)
    label_counts: dict[str, int] = field(default_factory=dict)
    own_chars: int = 0
    chars: int = 0
    links: int = 0
    link_chars: int = 0

    @property
    def is_plain_prose(self) -> bool:
        """Whether this is a prose element (paragraph, heading, list, etc.) with no class or id."""
        return self.label in _PROSE_TAGS

    def add_child(self, tag: str, label: str, role: Role) -> "Element":
        """Create and return the next child element."""
        self.child_labels.append(label)
        self.label_counts[label] = position = self.label_counts.get(label, 0) + (
            tag in _POSITIONAL_TAGS
        )
        path_hash = xxh3_64_intdigest(f"{label}:{position}".encode(), self.node) >> 1
        region = max(self.region, role) if role <= Role.ARTICLE else self.region
        return Element(tag, label, role, self, path_hash, region)


@dataclass
class Page:
    """A parsed page: elements in document order (root first), and text blocks paired with their containing elements."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]


def _classify_element(tag: str, raw_attrs: str, region: Role) -> tuple[str, Role]:
    """Return an element's label (its tag followed by the words in its class and id) and its role."""
    attrs = (
        parse_attributes(raw_attrs)
        if _RELEVANT_ATTRIBUTE_PATTERN.search(raw_attrs)
        else {}
    )
    # Ignore heading ids, which are usually generated from the heading text.
    class_and_id = (
        attrs.get("class", "")
        + " "
        + ("" if tag in HEADING_TAGS else attrs.get("id", ""))
    )
    words = [
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", class_and_id)
        )
    ]
    label = " ".join([tag, *words])
    # A header inside the content holds the headline, so it is not boilerplate.
    keywords = (
        {tag, *words} - {"header"}
        if region or _CONTENT_KEYWORDS.intersection(words)
        else {tag, *words}
    )
    is_hidden = "hidden" in attrs or (
        "style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
    )
    if (
        is_hidden
        or keywords & _DISCUSSION_KEYWORDS
        or attrs.get("role") in _BOILERPLATE_ROLES
    ):
        return label, Role.FURNITURE
    if tag in _BOILERPLATE_TAGS and tag in keywords:
        return label, Role.FURNITURE
    if content_role := _CONTENT_ROLES.get(tag) or _CONTENT_ROLES.get(attrs.get("role")):
        return label, content_role
    return label, (
        Role.LIKELY_FURNITURE
        if tag == "form" or keywords & _BOILERPLATE_KEYWORDS
        else Role.UNSTATED
    )


class _PageBuilder:
    """Builds a `Page` from HTML tokens, implicitly closing unclosed tags as a browser would."""

    def __init__(self):
        self.open = Element("body", "body", Role.UNSTATED, None, ROOT)
        self.page = Page([self.open], [])
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.in_link = False
        self.silenced_by: list[str] = []
        self.silenced_in: Element | None = None

    def text(self, text: str) -> None:
        if not self.silenced_by:
            self.pieces.append(text)
            if self.in_link:
                self.open.link_chars += len(text.strip())

    def end_block(self) -> None:
        if self.pieces and (text := block_text(self.pieces)):
            self.page.blocks.append((self.open, text))
            self.open.own_chars += len(text)
        self.pieces.clear()

    def close_element(self) -> str:
        element = self.open
        self.open_tags[element.tag] -= 1
        self.open = element.parent
        self.in_link = self.in_link and not element.links
        if element is self.silenced_in:
            self.silenced_by.clear()
        return element.tag

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                self.open.tag == "p"
                or self.open.tag in HEADING_TAGS
                or self.open.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.close_element()
            if tag != "hr":
                is_plain = not raw_attrs and tag in _PROSE_TAGS
                label, role = (
                    (tag, Role.UNSTATED)
                    if is_plain
                    else _classify_element(tag, raw_attrs, self.open.region)
                )
                self.open = self.open.add_child(tag, label, role)
                self.open_tags[tag] += 1
                self.page.elements.append(self.open)
        elif tag == "br":
            self.pieces.append(" ")
        elif self.silenced_by:
            if tag == self.silenced_by[0] and not raw_attrs.endswith("/"):
                self.silenced_by.append(tag)
        elif self.is_silent(tag, raw_attrs):
            self.silenced_by, self.silenced_in = [tag], self.open
        elif tag == "a":
            self.in_link = True
            self.open.links += 1

    def is_silent(self, tag: str, raw_attrs: str) -> bool:
        if tag in _NODELESS_TAGS or raw_attrs.endswith("/"):
            return False
        if tag in _NON_TEXT_TAGS:
            return True
        # Inside a code block, a class such as "comment" is only used for syntax highlighting.
        if self.open_tags["pre"] or not _RELEVANT_ATTRIBUTE_PATTERN.search(raw_attrs):
            return False
        return (
            _classify_element(tag, raw_attrs, self.open.region)[1]
            >= Role.LIKELY_FURNITURE
        )

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while self.open_tags[tag] and self.close_element() != tag:
                pass
        elif self.silenced_by and tag == self.silenced_by[0]:
            self.silenced_by.pop()
        elif tag == "a":
            self.in_link = False


def parse_page(html: str | None) -> Page:
    """Parse HTML into a tree, tolerating malformed or deeply nested input. An element's `chars` covers its subtree."""
    builder = _PageBuilder()
    for text, _, _, closing_slash, tag, raw_attrs in iter_html_tokens(html or ""):
        if text:
            builder.text(text)
        if closing_slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), raw_attrs)
    builder.end_block()
    for element in reversed(builder.page.elements):
        element.chars += element.own_chars
        if element.parent:
            element.parent.chars += element.chars
    return builder.page
