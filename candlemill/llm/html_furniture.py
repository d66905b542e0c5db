"""Remove HTML boilerplate that can be detected without measuring text density.

User comments and notices are as dense as articles, but most can be identified by their tag, role,
class or id. Comment threads can also be detected by their DOM structure.
"""

import re
from collections.abc import Iterator

from candlemill.llm.html_tree import (
    HEADINGS,
    INLINE,
    Element,
    StatsByElement,
    compute_subtree_stats,
    find_article_candidates,
)

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a role, class or id that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog aside banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion disqus foot footer gdpr header masthead menu
    menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar""".split()
)
# An element with only these markers may just be a wrapper around the whole page.
_WRAPPER_MARKERS = frozenset(("form", "sidebar"))
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as `has-sidebar` and `tag-cookies` do not indicate the element's own role.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
_MAX_BYLINE_LENGTH = 60


def remove_boilerplate(body: Element) -> None:
    """Clear boilerplate elements in place, preserving the headings in article headers."""
    stats = compute_subtree_stats(body)
    article_candidates = find_article_candidates(stats)
    stack = [(body, False)]
    while stack:
        element, in_article = stack.pop()
        markers = _boilerplate_markers(element)
        if markers == {"header"} and _is_article_header(element):
            element.children = list(_iter_headings(element))
        elif markers and not _is_page_wrapper(element, markers, stats, body):
            element.children = []
        elif article_candidates and not in_article and _is_thread(element, stats):
            element.children = []
        in_article |= element.tag == "article" or element in article_candidates
        for child in element.elements():
            child.parent = element
            stack.append((child, in_article))


def _boilerplate_markers(element: Element) -> set[str]:
    markers = {element.tag} & _BOILERPLATE_TAGS
    if (
        element.attributes
        and element.tag not in HEADINGS
        and element.parent.tag != "code"
    ):
        attr_values = " ".join(
            element.attributes.get(name) or "" for name in ("role", "class", "id")
        )
        words = _NAME_WORDS.findall(_DESCRIPTIVE_NAME.sub("", attr_values))
        markers |= _BOILERPLATE_WORDS.intersection(map(str.lower, words))
    return markers


def _is_page_wrapper(
    element: Element, markers: set[str], stats: StatsByElement, body: Element
) -> bool:
    is_candidate = stats[element].has_headline or (
        markers <= _WRAPPER_MARKERS and not stats[body].has_headline
    )
    return (
        is_candidate
        and "header" not in markers
        and 2 * stats[element].chars > stats[body].chars
    )


def _is_article_header(header: Element) -> bool:
    """Return whether a header belongs to an article rather than the site."""
    parent = header.parent
    has_paragraphs = parent.tag != "body" and any(
        child.tag == "p" for child in parent.elements()
    )
    return parent.tag in ("article", "main", "section") or has_paragraphs


def _iter_headings(root: Element) -> Iterator[Element]:
    stack = [root]
    while stack:
        element = stack.pop()
        if element.tag in HEADINGS:
            yield element
        else:
            stack += reversed(element.elements())


def _is_thread(element: Element, stats: StatsByElement) -> bool:
    """Return whether at least 80% of the text is in multiple entries that start with a byline."""

    def has_byline(entry: Element) -> bool:
        first_node = entry
        while isinstance(first_node, Element) and first_node.tag not in INLINE:
            first_node = next(
                (node for node in first_node.children if _has_text(node, stats)), ""
            )
        limit = min(_MAX_BYLINE_LENGTH, stats[entry].chars)
        return isinstance(first_node, Element) and stats[first_node].chars < limit

    children = element.elements()
    if stats[element].has_headline or len(children) < 2:
        return False
    entry_lengths = [stats[child].chars for child in children if has_byline(child)]
    return len(entry_lengths) > 1 and sum(entry_lengths) >= 0.8 * stats[element].chars


def _has_text(node: Element | str, stats: StatsByElement) -> bool:
    return bool(node.strip() if isinstance(node, str) else stats[node].chars)
