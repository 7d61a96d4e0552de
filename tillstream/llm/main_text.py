"""Extract the main content of a web page by scoring its element tree.

Each paragraph is scored by length and comma count, and the score is propagated to its ancestors
with decaying weights. Container scores are discounted by link density. The highest-scoring
container is selected, along with any siblings that are part of the same article.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.llm.batches import make_text_udf
from tillstream.llm.html_tree import (
    PARAGRAPH_TAGS,
    Block,
    Element,
    Page,
    ElementRole,
    parse_html,
)
from tillstream.llm.page_clutter import find_suspect_elements, remove_boilerplate

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_COMMAS = ",，、،"
_FULL_PARAGRAPH_CHARS = 25
_LANDMARK_BONUS = 25
_CONTENT_BONUS = 10
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_SUSPECT_WEIGHT = 0.1
# Siblings with the same tag and classes form one article if enough of them have substantial
# non-link text, comparable in length to the top candidate.
_MIN_PEERS = 3
_PEER_CHARS = 300
# Tags that can be part of an article but are never its container.
_ARTICLE_PART_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure ol table tbody thead tr ul".split()
)


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add a `text` column with the article extracted from each row's full `html`.

    Blocks are separated by two newlines, character references are decoded, and whitespace within
    a block is collapsed. Null, empty or boilerplate-only HTML gives an empty string. Ties go to
    the first container. An existing `text` column is overwritten. Duplicate rows are preserved,
    and empty input gives empty output. No shuffle is required.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html or "") for html in documents.to_pylist()], pa.string()
        )

    return pages_df.withColumn("text", make_text_udf("string", extract_batch)("html"))


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = parse_html(html)
    remove_boilerplate(page)
    suspect_elements = find_suspect_elements(page)
    for block in page.blocks:
        score = _score_block(block) * (
            _SUSPECT_WEIGHT if block.element in suspect_elements else 1
        )
        for weight, ancestor in zip(
            _ANCESTOR_WEIGHTS, _find_container(block).lineage()
        ):
            ancestor.points += weight * score

    top_candidate = max(page.elements, key=_score)
    if not _score(top_candidate):
        return ""
    selected = _with_siblings(page, _expand_to_article(top_candidate))
    ancestors = set(top_candidate.lineage())
    for element in page.elements:
        if element.parent in selected and (
            element in ancestors or not _is_menu(element)
        ):
            selected.add(element)
    return "\n\n".join(block.text for block in page.blocks if block.element in selected)


def _find_container(block: Block) -> Element:
    """Return the container of the block's paragraph.

    An element that holds only this block and is not marked as content counts as the paragraph.
    """
    element = block.element
    is_wrapper = element.children == 1 and element.purpose is not ElementRole.CONTENT
    return (
        element.parent
        if element.parent and (element.tag in PARAGRAPH_TAGS or is_wrapper)
        else element
    )


def _score_block(block: Block) -> float:
    prose_chars = len(block.text) - block.link_chars
    comma_count = sum(map(block.text.count, _COMMAS))
    return min(prose_chars / _FULL_PARAGRAPH_CHARS, 1) * (
        1 + comma_count + min(prose_chars / 100, 3)
    )


def _link_density(element: Element) -> float:
    return element.link_chars / max(element.chars, 1)


def _link_adjusted_score(element: Element) -> float:
    return element.points * (1 - _link_density(element))


def _score(element: Element) -> float:
    if element.purpose is not ElementRole.CONTENT or not element.points:
        return _link_adjusted_score(element)
    bonus = _LANDMARK_BONUS if element.tag in ("article", "main") else _CONTENT_BONUS
    return _link_adjusted_score(element) + bonus * (1 - _link_density(element))


def _expand_to_article(candidate: Element) -> Element:
    """Return the enclosing `<article>`, or else walk up past article parts and wrapper elements."""
    for ancestor in candidate.lineage():
        if ancestor.tag == "article":
            return ancestor
    while candidate.parent and (
        candidate.tag in _ARTICLE_PART_TAGS or candidate.parent.chars == candidate.chars
    ):
        candidate = candidate.parent
    return candidate


def _with_siblings(page: Page, candidate: Element) -> set[Element]:
    siblings = [elem for elem in page.elements if elem.parent is candidate.parent]
    same_markup = {
        elem
        for elem in siblings
        if (elem.tag, elem.classes) == (candidate.tag, candidate.classes)
    }
    peers = {
        elem
        for elem in same_markup
        if 2 * elem.prose_chars > max(candidate.chars, _PEER_CHARS)
    }

    def should_include(sibling: Element) -> bool:
        has_high_score = _link_adjusted_score(sibling) >= max(
            _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * _link_adjusted_score(candidate)
        )
        if candidate.tag in ("article", "main"):
            return has_high_score and sibling.tag == candidate.tag
        is_article_part = (
            sibling.tag in _ARTICLE_PART_TAGS
            or (
                sibling in same_markup
                and (candidate.classes or candidate.tag == "section")
            )
            or (sibling in peers and len(peers) >= _MIN_PEERS)
        )
        is_content = sibling.purpose is ElementRole.CONTENT
        return has_high_score or (
            (is_article_part or is_content) and _link_density(sibling) < 0.25
        )

    return {candidate, *filter(should_include, siblings)}


def _is_menu(element: Element) -> bool:
    max_link_density = 0.8 if element.tag in PARAGRAPH_TAGS else 0.5
    return element.links > 1 and _link_density(element) > max_link_density
