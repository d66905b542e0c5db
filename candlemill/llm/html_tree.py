"""Parse HTML leniently into an element tree using the standard library's HTML tokenizer."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that do not begin a new line of text.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label
    mark nobr picture q rp rt ruby s samp script select small span strike strong style sub sup svg
    time tt u var wbr""".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Minimum number of non-link characters, excluding the headline, in an article candidate.
_MIN_TEXT_LENGTH = 40
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open blocks that each start tag implicitly closes. Any block element closes a `p`.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None" = field(repr=False)
    children: "list[Element | str]" = field(default_factory=list, repr=False)

    @property
    def is_link(self) -> bool:
        return self.tag == "a" and "href" in self.attributes

    def elements(self) -> "list[Element]":
        """Return the child elements, excluding text nodes."""
        return [child for child in self.children if not isinstance(child, str)]

    def path(self) -> "list[Element]":
        """Return this element and its ancestors, up to the body."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path

    def subtree(self) -> "list[Element]":
        """Return this element and its descendants in breadth-first order."""
        elements = [self]
        for element in elements:
            elements += element.elements()
        return elements


@dataclass
class SubtreeStats:
    """Character and tag counts aggregated over an element's subtree."""

    chars: int = 0
    link_chars: int = 0
    headline_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    has_headline: bool = False


StatsByElement = dict[Element, SubtreeStats]


def compute_subtree_stats(body: Element) -> StatsByElement:
    """Return subtree statistics for every element, with parents ordered before their children."""
    stats = {element: SubtreeStats() for element in body.subtree()}
    for element, element_stats in reversed(stats.items()):
        element_stats.has_headline = element.tag in ("h1", "main")
        for child in element.children:
            if isinstance(child, str):
                element_stats.chars += len(child.strip())
                continue
            child_stats = stats[child]
            element_stats.chars += child_stats.chars
            element_stats.link_chars += child_stats.link_chars
            element_stats.headline_chars += child_stats.headline_chars
            element_stats.tags += child_stats.tags + 1
            element_stats.link_tags += child_stats.link_tags + child.is_link
            element_stats.has_headline |= child_stats.has_headline
        if element.is_link:
            element_stats.link_chars, element_stats.headline_chars = (
                element_stats.chars,
                0,
            )
        elif element.tag == "h1":
            element_stats.headline_chars = (
                element_stats.chars - element_stats.link_chars
            )
    return stats


def find_article_candidates(stats: StatsByElement) -> set[Element]:
    """Return the innermost descendants of the body that contain a headline and enough text."""

    def has_headline_and_text(element: Element) -> bool:
        counts = stats[element]
        return (
            0
            < counts.headline_chars
            <= counts.chars - counts.link_chars - _MIN_TEXT_LENGTH
        )

    candidates = set(filter(has_headline_and_text, stats))
    return {node for node in candidates if node.parent} - {
        node.parent for node in candidates
    }


def parse_html(html: str) -> Element:
    """Parse a page's visible content and decode character references. Accepts any malformed input."""
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")))
    builder.close()
    return builder.body


def _is_hidden(element: Element) -> bool:
    if element.tag in _SKIPPED_TAGS or "hidden" in element.attributes:
        return True
    return bool(_HIDDEN_STYLE.search(element.attributes.get("style") or ""))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.body = self._current = Element("body", {}, None)
        self._open_blocks = ["body"]
        self._open = Counter()

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag == "a":
            self._close(tag)
        elif tag not in INLINE and tag != "br":
            while self._open_blocks[-1] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close(self._open_blocks[-1])
        element = Element(tag, dict(attrs), self._current)
        if not _is_hidden(element):
            self._current.children.append(element)
        if tag not in _VOID:
            self._current = element
            self._open[tag] += 1
            if tag not in INLINE:
                self._open_blocks.append(tag)

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        self._current.children.append(data)

    def parse_marked_section(self, i, report=1):
        # Browsers parse `<![...]>` as a comment; the tokenizer would raise on an unknown keyword.
        return self.parse_bogus_comment(i, report)

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with its open descendants."""
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            self._open[self._current.tag] -= 1
            if self._current.tag not in INLINE:
                self._open_blocks.pop()
            self._current = self._current.parent
