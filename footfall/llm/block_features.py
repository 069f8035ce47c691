"""Feature extraction for leaf blocks, based on their text, ancestors and position in the page."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

from footfall.llm.blocks import HEADINGS, Block, Element, Page

# Common class, id and role names for article content and boilerplate. Long names match as
# substrings, short ones only as whole words.
ARTICLE_NAME_PATTERN = re.compile(
    "article|body|content|entry|main|post|prose|story|text"
)
BOILERPLATE_NAME_PATTERN = re.compile(
    r"""advert|banner|breadcrumb|comment(?!ary)|complementary|consent|contentinfo|cookie|copyright
    |disqus|footer|masthead|menu|newsletter|notice|pagination|popup|promo|related|sidebar|sponsor
    |subscribe|toolbar|widget|\bnav|nav\b|\bads?(?:box|slot|unit)?\b
    |\b(?:alert|byline|dialog|discussion|foot|gdpr|login|modal|pager|recommended|replies|reply
    |respond|responses|search|share|sharing|side|signup|social|tags|topbar)\b""",
    re.VERBOSE,
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Cap on block length in characters, to keep the feature within the range seen in training.
_LONG_BLOCK_LENGTH = 400
_OWN_TAGS = (
    {"p"},
    {"h1"},
    HEADINGS - {"h1"},
    {"li", "dd", "dt"},
    {"td", "th"},
    {"pre"},
)
_ANCESTOR_TAGS = ("article", "main", "header", "form", "blockquote", "table", "figure")
_CONTEXT_FLAGS = (*_ANCESTOR_TAGS, "named article", "furniture")
# Splits names into words and strips those describing an element's topic or adjacent content.
_WORD_BREAK = re.compile(
    r"\b(?:category|has|no|tag|with)-\S+|[0-9_]|(?<=[a-z])(?=[A-Z])"
)


def block_features(page: Page) -> Iterator[list[float]]:
    """Yield a feature vector for each block in the page."""
    flags = _get_inherited_flags(page)
    content_blocks = [
        block for block in page.blocks if "furniture" not in flags[block.element]
    ]
    prose_lengths = _sum_over_subtrees(
        page, ((block.element, block.prose) for block in content_blocks)
    )
    link_lengths = _sum_over_subtrees(
        page, ((block.element, block.linked) for block in page.blocks)
    )
    text_lengths = _sum_over_subtrees(
        page, ((block.element, len(block.text)) for block in page.blocks)
    )
    headline = _find_headline(page, content_blocks)
    densest = _find_densest_element(page, content_blocks)
    article = _get_subtree_elements(
        page, _find_article_container(headline, prose_lengths) if headline else densest
    )
    densest_subtree = _get_subtree_elements(page, densest)
    total_prose = prose_lengths[page.elements[0]] or 1
    landmark_tags = {"article", "main"} & set().union(
        *(flags[block.element] for block in content_blocks)
    )

    before_headline = headline is not None
    for block in page.blocks:
        before_headline &= block is not headline
        element, text, block_flags = block.element, block.text, flags[block.element]
        parent = element.parent or element
        link_ratio = block.linked / len(block.text)
        text_features = [
            math.log(min(len(text), _LONG_BLOCK_LENGTH)) / 4,
            text[-1] in ".!?。",
            "©" in text,
        ]
        link_features = [
            link_ratio,
            link_ratio > 0.7 and block.links > 1,
            link_lengths[parent] / text_lengths[parent],
        ]
        tag_features = [element.tag in tags for tags in _OWN_TAGS] + [
            flag in block_flags for flag in _CONTEXT_FLAGS
        ]
        position_features = [
            block is headline,
            before_headline,
            element in article and "furniture" not in block_flags,
            element not in article and headline is not None,
            element in densest_subtree and "furniture" not in block_flags,
            not landmark_tags <= block_flags,
            prose_lengths[parent] / total_prose,
        ]
        yield [1, *text_features, *link_features, *tag_features, *position_features]


def _get_inherited_flags(page: Page) -> dict[Element, frozenset[str]]:
    """Map each element to the ``_CONTEXT_FLAGS`` set on it or any of its ancestors.

    A boilerplate-like name is ignored if the element contains a headline and much of the page.
    """
    root = page.elements[0]
    prose_lengths = _sum_over_subtrees(
        page, ((block.element, block.prose) for block in page.blocks)
    )
    landmarks = [
        (element, 1) for element in page.elements if element.tag in ("h1", "main")
    ]
    titles = [
        (block.element, 1) for block in page.blocks if _repeats_title(page, block)
    ]
    landmark_counts = _sum_over_subtrees(page, landmarks + titles)
    flags = {root: frozenset[str]()}
    for element in page.elements[1:]:
        parent_flags = flags[element.parent]
        tag = element.tag
        names = _WORD_BREAK.sub(" ", element.names).lower()
        if tag == "header":
            is_boilerplate = not (
                landmark_counts[element]
                and parent_flags & {"article", "main", "named article"}
            )
        elif tag == "form" or BOILERPLATE_NAME_PATTERN.search(names):
            wraps_content = (
                landmark_counts[element]
                and 5 * prose_lengths[element] > prose_lengths[root]
            )
            is_boilerplate = not wraps_content and tag not in ("html", "body", "main")
        else:
            is_boilerplate = False
        own_flags = {tag} if tag in _ANCESTOR_TAGS else set()
        if is_boilerplate or tag in BOILERPLATE_TAGS:
            own_flags.add("furniture")
        if tag not in ("html", "body") and ARTICLE_NAME_PATTERN.search(names):
            own_flags.add("named article")
        flags[element] = (
            parent_flags if own_flags <= parent_flags else parent_flags | own_flags
        )
    return flags


def _find_headline(page: Page, content_blocks: list[Block]) -> Block | None:
    """Return the heading that matches the page title, falling back to the first h1, then h2."""
    headings = [block for block in content_blocks if block.element.tag in HEADINGS]
    title_matches = (block for block in headings if _repeats_title(page, block))
    top_headings = (
        block for block in headings if block.element.tag <= "h2" and block.prose
    )
    return next(title_matches, None) or min(
        top_headings, key=lambda block: block.element.tag, default=None
    )


def _repeats_title(page: Page, block: Block) -> bool:
    return block.element.tag in HEADINGS and page.title.startswith(block.text)


def _find_article_container(
    headline: Block, prose_lengths: dict[Element, int]
) -> Element:
    """Return the headline's enclosing article, or else its nearest ancestor with other prose."""
    ancestors = [headline.element]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    articles = (element for element in ancestors if element.tag == "article")
    prose_containers = (
        element for element in ancestors if prose_lengths[element] > headline.prose
    )
    return next(articles, None) or next(prose_containers, ancestors[-1])


def _find_densest_element(page: Page, content_blocks: list[Block]) -> Element:
    """Return the element with the most prose in itself and its direct children."""
    prose_lengths: dict[Element, int] = defaultdict(int)
    for block in content_blocks:
        prose_lengths[block.element] += block.prose
        prose_lengths[block.element.parent or block.element] += block.prose
    return max(prose_lengths, key=prose_lengths.get, default=page.elements[0])


def _get_subtree_elements(page: Page, root: Element) -> set[Element]:
    subtree = {root}
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _sum_over_subtrees(
    page: Page, values: Iterable[tuple[Element, int]]
) -> dict[Element, int]:
    """Sum ``values`` over each element and all of its descendants."""
    totals = dict.fromkeys(page.elements, 0)
    for element, value in values:
        totals[element] += value
    for element in page.elements[:0:-1]:
        totals[element.parent] += totals[element]
    return totals
