"""Extract the main text of web pages using composite text density.

Follows Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Content has many
characters per tag and low link density. The article is the element with the highest sum of child
densities, and the minimum density on its path to the body is the threshold for any additional
content. Obvious boilerplate is removed first; see `html_furniture`.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.llm.batches import to_object_array, text_slices
from candlemill.llm.html_furniture import remove_boilerplate
from candlemill.llm.html_tree import (
    HEADINGS,
    INLINE,
    Element,
    compute_subtree_stats,
    find_article_candidates,
    parse_html,
)
from candlemill.llm.tables import sanitize_text

_PARAGRAPHS = HEADINGS | {"p", "pre", "li", "dt", "dd", "caption", "figcaption"}
# Block elements that group paragraphs but are not a complete article themselves.
_GROUPING_TAGS = frozenset(
    "blockquote dl figure ol table tbody tfoot thead tr ul".split()
)
# Density multiplier for content under a headline, so a short article outranks a long notice.
_HEADLINE_WEIGHT = 5


def main_text(html_column: str) -> Column:
    """Return a column that applies `extract_main_text` to each page in `html_column`.

    Null pages yield an empty string. Rows are processed independently, with no shuffle.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        chunks = (to_object_array(pages[row_slice]) for row_slice in text_slices(pages))
        return pa.array(
            [extract_main_text(html) for chunk in chunks for html in chunk], pa.string()
        )

    return extract(sanitize_text(html_column))


def extract_main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, or "" if there are none.

    Whitespace within a block is collapsed, and `<br>` ends a block. Handles malformed markup and
    arbitrary nesting depth. Density ties resolve to the outermost element, then the first.
    """
    body = parse_html(html)
    remove_boilerplate(body)
    page = _Page(body)
    blocks = (block for section in page.content() for block in page.blocks(section))
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, weighted to favour a low ratio of link characters and tags."""
    if not chars:
        return 0.0
    non_link_chars = max(chars - link_chars, 1)
    link_chars = max(link_chars, 1)
    tags = max(tags, 1)
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / max(link_tags, 1), base)


class _Page:
    """A page's element densities, main content element (`core`) and density `threshold`."""

    def __init__(self, body: Element):
        self.body = body
        self.sizes = compute_subtree_stats(body)
        self.density: dict[Element, float] = {}
        self.density_sum: dict[Element, float] = {}
        link_ratio = self.sizes[body].link_chars / max(self.sizes[body].chars, 1)

        def get_child_density(child: Element | str) -> float:
            if isinstance(child, str):
                return composite_density(len(child.strip()), 0, 0, 0, link_ratio)
            return (self.density_sum if child.tag in _GROUPING_TAGS else self.density)[
                child
            ]

        for element, stats in reversed(self.sizes.items()):
            counts = stats.chars, stats.link_chars, stats.tags, stats.link_tags
            self.density[element] = composite_density(*counts, link_ratio)
            self.density_sum[element] = sum(map(get_child_density, element.children))
        self.core = self._densest_text()
        self.threshold = min(self.density[element] for element in self.core.path())

    def content(self) -> list[Element]:
        """The core with its headline and the other parts of an interrupted text, in page order."""
        core_ancestors = set(self.core.path()[1:])
        sections = []
        stack = [self.body]
        while stack:
            element = stack.pop()
            if element is self.core or self._is_twin(element):
                sections.append(element)
            elif self.density[element] < self.threshold:
                continue
            elif element not in core_ancestors and self._continues_core(element):
                sections.append(element)
            else:
                stack += reversed(element.elements())
        return self._headline_before(sections[0]) + sections

    def blocks(self, root: Element) -> Iterator[str]:
        """Yield the text of each block under `root`, skipping link lists."""
        fragments, stack = [], [root]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                fragments.append(node)
            elif node is not None and node.tag in INLINE:
                stack += reversed(node.children)
            else:
                yield "".join(fragments)
                fragments = []
                if node is not None and not self._is_link_list(node):
                    # None is the end-of-block sentinel.
                    stack += [None, *reversed(node.children)]

    def _densest_text(self) -> Element:
        """Return the container with the highest weighted density sum.

        An enclosing `article` element, or a large enough nested one, takes precedence.
        """
        boosted = {
            node
            for root in find_article_candidates(self.sizes)
            for node in root.subtree()
        }

        def score(element: Element) -> float:
            return self.density_sum[element] * (
                _HEADLINE_WEIGHT if element in boosted else 1
            )

        core = max(filter(_is_container, self.sizes), key=score)
        if enclosing_articles := [
            element for element in core.path() if element.tag == "article"
        ]:
            return enclosing_articles[0]
        nested_articles = (
            element for element in core.subtree() if element.tag == "article"
        )
        candidates = (
            node
            for node in nested_articles
            if 4 * self.sizes[node].chars >= self.sizes[core].chars
        )
        return max(candidates, key=score, default=core)

    def _is_twin(self, element: Element) -> bool:
        """Return whether an element is a sibling section of `core` with the same tag and class."""
        tag = self.core.tag
        css_class = self.core.attributes.get("class")
        matches_core = (element.tag, element.attributes.get("class")) == (
            tag,
            css_class,
        )
        return (
            matches_core
            and element.parent is self.core.parent
            and (tag == "section" or bool(css_class))
        )

    def _continues_core(self, element: Element) -> bool:
        """Return whether an element starts with `p` or `h1` and is at least half as dense as `core`."""
        tags = [child.tag for child in element.elements()]
        is_dense = all(
            2 * metric[element] >= metric[self.core]
            for metric in (self.density, self.density_sum)
        )
        return (
            self.core.tag != "article"
            and len(tags) > 1
            and tags[0] in ("p", "h1")
            and is_dense
        )

    def _headline_before(self, first_section: Element) -> list[Element]:
        """Return the nearest preceding `h1` if the section has no headline.

        Headings that are only a link, such as the site name, are skipped.
        """
        if not self.sizes[first_section].has_headline:
            for element in first_section.path()[:-1]:
                siblings = element.parent.elements()
                for sibling in reversed(siblings[: siblings.index(element)]):
                    if self.sizes[sibling].headline_chars:
                        return [node for node in sibling.subtree() if node.tag == "h1"][
                            -1:
                        ]
        return []

    def _is_link_list(self, element: Element) -> bool:
        stats = self.sizes[element]
        is_text_block = element.tag in _PARAGRAPHS or element.tag in ("td", "th", "tr")
        is_link_heavy = (
            self.density[element] < self.threshold
            and 2 * stats.link_chars > stats.chars
        )
        return is_link_heavy and not is_text_block


def _is_container(element: Element) -> bool:
    return not (
        element.tag in INLINE
        or element.tag in _PARAGRAPHS
        or element.tag in _GROUPING_TAGS
    )
