"""Detect page boilerplate before content scoring.

Markup is a useful but fallible signal: a misleading class name or a missing end tag can put the
whole article inside an element marked as an advert or a menu.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import takewhile

from tillstream.llm.html_tree import HEADING_TAGS, Block, Element, Page, ElementRole

_ARTICLE_CHARS = 200
_SIGNATURE_CHARS = 50
_NON_COMMENT_TAGS = ("blockquote", "tr")
# Common English patterns for comment thread headings, container classes and comment bylines.
_THREAD_HEADING = re.compile(
    r"(?:(?:\d+|readers?'?|user|your) )?comments(?: \(\d+\))?:?|\d+ (?:comment|responses?|replies)"
    r"|(?:leave|add|post) a (?:comment|reply)|join the (?:conversation|discussion)",
    re.IGNORECASE,
)
_THREAD_CLASS = re.compile(r"discussion|feedback|reactions|thread", re.IGNORECASE)
_BYLINE = re.compile(r"\b(?:commented|replied|said|says|wrote):?$")


def remove_boilerplate(page: Page) -> None:
    """Remove the text of menus, headers, sidebars, adverts, forms and reader comments in place."""
    suspects = {
        el
        for el in page.elements
        if el.purpose in (ElementRole.LAYOUT, ElementRole.CLUTTER)
    }
    suspects |= _find_comment_sections(page) | _find_siblings_with_bylines(
        page, _BYLINE.search
    )
    dropped = _expand_to_descendants(page, suspects)

    remaining_chars = sum(
        len(block.text) - block.link_chars for block in _remaining_blocks(page, dropped)
    )
    candidate = max(
        _find_article_candidates(page, dropped),
        key=lambda el: el.prose_chars,
        default=None,
    )
    if candidate and candidate.prose_chars > remaining_chars:
        dropped = _expand_to_descendants(page, suspects.difference(candidate.lineage()))
    page.keep(_remaining_blocks(page, dropped))


def find_suspect_elements(page: Page) -> set[Element]:
    """Return elements that resemble comments, and unmarked elements outside a titled article."""
    threads = {el for el in page.elements if _THREAD_CLASS.search(el.classes)}
    suspects = page.within(
        threads | _find_siblings_with_bylines(page, lambda line: line[-1] not in ".!?")
    )
    in_articles = page.within(el for el in page.elements if el.tag == "article")
    if any(
        block.element.tag == "h1" and block.element in in_articles
        for block in page.blocks
    ):
        content_elements = page.within(
            el for el in page.elements if el.purpose is ElementRole.CONTENT
        )
        suspects |= set(page.elements) - content_elements - in_articles
    return suspects


def _remaining_blocks(page: Page, dropped: set[Element]) -> list[Block]:
    return [block for block in page.blocks if block.element not in dropped]


def _expand_to_descendants(page: Page, suspects: set[Element]) -> set[Element]:
    """Return `suspects` and their descendants, except the headings in an article's own header."""
    in_articles = page.within(el for el in page.elements if el.tag == "article")
    dropped, article_headers = set(), set()
    for element in page.elements[1:]:
        parent = element.parent
        if element in suspects:
            dropped.add(element)
            in_content = parent.purpose is ElementRole.CONTENT or parent in in_articles
            if _is_header(element) and in_content and parent not in dropped:
                article_headers.add(element)
        elif parent in article_headers:
            if element.tag not in HEADING_TAGS:
                dropped.add(element)
                article_headers.add(element)
        elif parent in dropped:
            dropped.add(element)
    return dropped


def _find_article_candidates(page: Page, dropped: set[Element]) -> Iterator[Element]:
    """Yield dropped elements that may be the article.

    Candidates are only yielded when all titles, or all elements marked as content, were dropped.
    """
    titles = [block.element for block in page.blocks if block.element.tag == "h1"]
    if dropped.issuperset(titles):
        in_headers = page.within(filter(_is_header, page.elements))
        visited = set()
        for title in titles:
            for element in takewhile(lambda el: el not in visited, title.lineage()):
                visited.add(element)
                is_article_like = (
                    element.tag == "article" or element.prose_chars >= _ARTICLE_CHARS
                )
                if is_article_like and element not in in_headers:
                    if element in dropped:
                        yield element
                    break

    content_elements = [
        el for el in page.elements if el.purpose is ElementRole.CONTENT and el.chars
    ]
    if dropped.issuperset(content_elements):
        clutter = page.within(
            el for el in page.elements if el.purpose is ElementRole.CLUTTER
        )
        yield from (
            el for el in content_elements if el.tag == "main" or el not in clutter
        )


def _find_comment_sections(page: Page) -> set[Element]:
    """Return headings such as "3 comments" and their following siblings, unless in a byline."""
    headings = {
        block.element
        for block in page.blocks
        if block.element.tag in HEADING_TAGS - {"h1"}
        and _THREAD_HEADING.fullmatch(block.text)
    }
    parents_with_text = set()
    parents_with_prose = set()
    thread_parents = set()
    comments = set()
    for element in page.elements if headings else ():
        parent = element.parent
        if element in headings and (
            parent in parents_with_prose or parent not in parents_with_text
        ):
            thread_parents.add(parent)
        if parent in thread_parents:
            comments.add(element)
        if element.chars:
            parents_with_text.add(parent)
        if element.tag not in HEADING_TAGS and element.prose_chars >= _ARTICLE_CHARS:
            parents_with_prose.add(parent)
    return comments


def _find_siblings_with_bylines(
    page: Page, matches_byline: Callable[[str], object]
) -> set[Element]:
    """Return siblings that each start with a short byline, such as a name or a date.

    At least two such siblings must have the same tag and classes.
    """
    visited, post_groups = set(), defaultdict(list)
    for block in page.blocks:
        is_byline = (
            len(block.text) <= _SIGNATURE_CHARS
            and block.element.tag not in HEADING_TAGS
            and matches_byline(block.text)
        )
        for element in takewhile(lambda el: el not in visited, block.element.lineage()):
            visited.add(element)
            is_post = (
                element.chars > 2 * len(block.text)
                and element.tag not in _NON_COMMENT_TAGS
            )
            if is_byline and is_post:
                post_groups[element.parent, element.tag, element.classes].append(
                    element
                )
    return {
        post
        for siblings in post_groups.values()
        if len(siblings) > 1
        for post in siblings
    }


def _is_header(element: Element) -> bool:
    return (
        element.purpose is ElementRole.LAYOUT
        and "header" in f"{element.tag} {element.classes}"
    )
