"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors,
decaying at each level. A container's score is discounted by its link density. The best container
is kept, along with any siblings that also score well or look like prose.

Tags and names such as `sidebar` only weight the scores, and are ignored on the ancestors of an
article identified by its headline. Ancestors of the top candidate are never dropped. Other
boilerplate is dropped if its structure is consistent with its name, and the rest is rescored.
"""

from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyhaul.llm.expressions import sanitize_text
from tallyhaul.llm.html_tree import (
    BLOCK_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    EMPTY_NAME_HINTS,
    PARAGRAPH_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    Page,
)

TABLE_PART_TAGS = set("thead tbody tfoot tr td th".split())
_CONTAINER_TAGS = BLOCK_TAGS - PARAGRAPH_TAGS - TABLE_PART_TAGS

# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
CONTENT_BONUS = 1.5
MENU_LINK_DENSITY = 0.5

# Score multiplier inside boilerplate, and the unweighted score needed to count as an article there.
BOILERPLATE_WEIGHT = 0.05
MIN_ARTICLE_SCORE = 10

# How much more likely a container is to be the article if it starts with one of these headings.
TITLE_WEIGHTS = {"h1": 10, "h2": 3}

# Bonus for an article element containing the headline, so a short article outranks a long notice.
HEADLINE_SCORE = 25

# This many sibling posts with bylines form a comment thread, whose paragraphs are downweighted.
MIN_THREAD_POSTS = 3
THREAD_RATIO = 0.1

# To be kept, a sibling of the best container needs either a fraction of the top score (higher if
# their tags or names differ) or the length of a standalone paragraph.
SIBLING_SCORE_RATIO = 0.2
NON_SIBLING_SCORE_RATIO = 0.6
STANDALONE_PARAGRAPH_CHARS = 80

# Minimum average link text length for links to count as citations rather than menu items.
CITATION_CHARS = 12


def extract_pages(
    pages: DataFrame,
    keep_columns: tuple[str, ...] = ("page_id", "url"),
    html_column: str = "html",
) -> DataFrame:
    """Return `keep_columns` for each row, plus the page's main `text` and its length `n_chars`.

    Null and boilerplate-only pages produce an empty string. Malformed HTML is parsed leniently.
    Duplicate rows are preserved, other columns are ignored regardless of name, and empty input
    returns no rows. Requires no shuffle.
    """
    texts = pages.select(
        *keep_columns, main_text(sanitize_text(html_column)).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: Column) -> Column:
    """Extract the article text from non-null HTML, in document order with normalized whitespace."""

    @arrow_udf("string")
    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py()) for page in pages), pa.string()
        )

    return extract_batch(html)


def extract_main_text(html: str) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    blocks = score_elements(page)
    anchor = _find_anchor_container(page)
    _downweight_boilerplate(page, anchor)
    _propagate_scores(page, blocks)
    candidates = (
        element for element in page.elements if _is_eligible_container(element, anchor)
    )
    _drop_boilerplate(page, max(candidates, key=score))

    blocks = score_elements(page)
    _keep_with_siblings(_select_best_container(page), page)
    content_blocks = _strip_trailing_replies(
        [block for block in blocks if block.owner.kept]
    )
    return " ".join(block.text for block in content_blocks)


def score(element: Element) -> float:
    """Return an element's content score, discounted by its link density."""
    is_titled_article = (
        element.tag == "article" and element.holds_headline and element.blocks > 1
    )
    raw_score = element.points + HEADLINE_SCORE * element.weight * is_titled_article
    if not raw_score:
        return 0
    return (
        raw_score
        * (1 - element.link_density)
        * (CONTENT_BONUS if element.is_content else 1)
    )


def score_elements(page: Page) -> list[Block]:
    """Score every element, ignoring dropped text, and return the non-empty blocks."""
    blocks = _measure(page)
    _mark_comment_threads(page)
    _propagate_scores(page, blocks)
    return blocks


def _measure(page: Page) -> list[Block]:
    for element in page.elements:
        element.blocks = element.chars = element.link_chars = element.posts = 0
        element.links = int(element.target is not None and not element.dropped)
        element.outward_links = element.links and int("//" in element.target[:8])
        element.opening, element.holds_headline = (
            None,
            element.tag == "h1" and not element.dropped,
        )
    for block in filter(lambda block: block.pieces, page.blocks):
        visible = [
            (element, text) for element, text in block.pieces if not element.dropped
        ]
        block.text = " ".join("".join(text for _, text in visible).split())
        link_text = " ".join(
            " ".join(text for element, text in visible if element.in_link).split()
        )
        block.owner.blocks += bool(block.text)
        block.owner.chars += len(block.text)
        block.owner.link_chars += min(len(link_text), len(block.text))
    for element in reversed(page.elements[1:]):
        parent = element.parent
        parent.blocks += element.blocks
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.links += element.links
        parent.outward_links += element.outward_links
        parent.holds_headline |= element.holds_headline
    blocks = [block for block in page.blocks if block.text]
    for block in blocks:
        for element in takewhile(
            lambda ancestor: not ancestor.opening, block.owner.lineage()
        ):
            element.opening = block
    return blocks


def _is_post(element: Element) -> bool:
    """Return whether a container starts with a short non-heading block, such as a byline."""
    if element.blocks < 2 or element.tag not in ("article", "div", "li"):
        return False
    return (
        len(element.opening.text) < FULL_PARAGRAPH_CHARS
        and element.opening_tag not in HEADING_TAGS
    )


def _mark_comment_threads(page: Page) -> None:
    """Flag unlabelled comment threads by detecting sibling posts with bylines."""
    for element in page.elements[1:]:
        element.parent.posts += _is_post(element)
    has_headline = page.elements[0].holds_headline
    for element in page.elements[1:]:
        is_thread = (
            element.posts >= MIN_THREAD_POSTS
            and has_headline
            and not element.holds_headline
        )
        element.in_thread = element.parent.in_thread or (
            is_thread and not element.is_content
        )


def _propagate_scores(page: Page, blocks: list[Block]) -> None:
    for element in page.elements:
        element.points = element.own_points = 0
    for block in blocks:
        length = len(block.text)
        comma_count = sum(map(block.text.count, ",，、،"))
        block_score = min(length / FULL_PARAGRAPH_CHARS, 1) + length / 100 + comma_count
        owner = block.owner
        block_score *= owner.weight * (THREAD_RATIO if owner.in_thread else 1)
        is_paragraph = owner.tag in PARAGRAPH_TAGS or (
            owner.blocks == 1 and not owner.is_content
        )
        container = owner.parent if is_paragraph and owner.parent else owner
        container.own_points += block_score
        for weight, ancestor in zip(ANCESTOR_SCORE_WEIGHTS, container.lineage()):
            ancestor.points += weight * block_score


def _find_anchor_container(page: Page) -> Element | None:
    """Return the best container identified by its tag or headline, ignoring name hints."""
    article_count = sum(element.tag == "article" for element in page.elements)

    def get_title_weight(element: Element) -> int:
        if element.is_article:
            title_tag = "h1" if element.holds_headline else element.opening_tag
            return TITLE_WEIGHTS.get(
                title_tag, element.tag == "main" or article_count == 1
            )
        return TITLE_WEIGHTS["h1"] * (element.opening_tag == "h1")

    def score_candidate(element: Element) -> float:
        return element.points * (1 - element.link_density) * get_title_weight(element)

    return max(
        filter(get_title_weight, page.elements), key=score_candidate, default=None
    )


def _downweight_boilerplate(page: Page, anchor: Element | None) -> None:
    """Downweight boilerplate subtrees, exempting `anchor` and its ancestors."""
    anchor_path = set(anchor.lineage()) if anchor else set()
    for ancestor in anchor_path - {anchor}:
        ancestor.names = EMPTY_NAME_HINTS
    for element in page.elements[1:]:
        is_exempt = element in anchor_path or element.tag in ("html", "body", "main")
        is_boilerplate = (
            element.is_furniture
            and not is_exempt
            and _has_boilerplate_structure(element)
        )
        element.weight = element.parent.weight * (
            BOILERPLATE_WEIGHT if is_boilerplate else 1
        )


def _has_boilerplate_structure(element: Element) -> bool:
    """Return whether an element named like boilerplate is also structured like it."""
    if element.tag in BOILERPLATE_TAGS or element.link_density > MENU_LINK_DENSITY:
        return True
    if element.tag in TABLE_PART_TAGS:
        return element.tag == "td" and element.blocks > 1
    is_section = (
        element.tag == "section"
        or element.opening_tag in HEADING_TAGS
        or element.blocks > 1
    )
    has_prose = (
        element.chars >= FULL_PARAGRAPH_CHARS * element.blocks and not element.in_thread
    )
    return element.names.plainly_furniture or not (is_section and has_prose)


def _is_eligible_container(element: Element, anchor: Element | None) -> bool:
    """Return whether a container is outside boilerplate or has enough prose to be an article."""
    if element.weight == 1 or element.points > MIN_ARTICLE_SCORE * element.weight:
        return True
    is_generic_container = element.tag in ("div", "section") and element.blocks > 1
    has_prose = element.chars - element.link_chars >= 2 * STANDALONE_PARAGRAPH_CHARS
    return not anchor and is_generic_container and has_prose


def _drop_boilerplate(page: Page, top_candidate: Element) -> None:
    """Drop boilerplate unless it contains `top_candidate` or appears inline within a sentence."""
    candidate_path = set(top_candidate.lineage())
    in_sentence = set()
    for block in page.blocks:
        if block.text and len(block.pieces) > 1:
            content_texts = (
                text for node, text in block.pieces if node.weight == block.owner.weight
            )
            if any(map(str.isalnum, "".join(content_texts))):
                for node, _ in block.pieces:
                    unvisited = takewhile(
                        lambda ancestor: ancestor not in in_sentence, node.lineage()
                    )
                    in_sentence.update(
                        takewhile(
                            lambda ancestor: ancestor.tag not in BLOCK_TAGS, unvisited
                        )
                    )
    for element in page.elements[1:]:
        is_boilerplate = element.weight < element.parent.weight
        element.dropped |= (
            is_boilerplate
            and element not in candidate_path
            and element not in in_sentence
        )
        element.dropped |= element.parent.dropped and not _is_article_headline(element)
    for element in page.elements:
        element.weight = 1


def _is_article_headline(element: Element) -> bool:
    """Return whether the element is an `h1` in an article header rather than the site header."""
    header = element.parent
    if element.tag != "h1" or "header" not in {header.tag, *header.names.words}:
        return False
    return header.parent.tag == "article" and not header.parent.dropped


def _select_best_container(page: Page) -> Element:
    """Select the top-scoring element, or a more suitable enclosing or child container."""
    best = max(page.elements, key=score)
    if article := next(
        (ancestor for ancestor in best.lineage() if ancestor.tag == "article"), None
    ):
        return article
    children = [
        element
        for element in page.elements
        if element.parent is best and score(element)
    ]
    best_child = max(children, key=score, default=best)
    if best_child.is_article and score(best_child) >= SIBLING_SCORE_RATIO * score(best):
        return best_child
    # A generic container scored mostly via its children may include unrelated text between them.
    if not best.is_content and best.own_points < SIBLING_SCORE_RATIO * best.points:
        best = best_child
    if best.tag == "tr" and _is_data_row(best, page):
        best = best.parent
    while best.parent and _is_fragment(best):
        best = best.parent
    return best


def _is_data_row(row: Element, page: Page) -> bool:
    """Return whether a sibling row has the same number of cells, which is rare in layout tables."""
    siblings = (
        other
        for other in page.elements
        if other.parent is row.parent and other is not row
    )
    return row.blocks > 1 and any(other.blocks == row.blocks for other in siblings)


def _is_fragment(element: Element) -> bool:
    """Return whether this is prose, its parent's only text, or one paragraph under a headline."""
    parent = element.parent
    parent_has_title = (
        parent.holds_headline
        and parent.opening_tag in HEADING_TAGS
        and parent.tag != "body"
    )
    is_single_paragraph = (
        element.blocks == 1
        and parent_has_title
        and parent.parent
        and not element.is_content
    )
    return (
        element.tag in PROSE_TAGS
        or parent.chars == element.chars
        or bool(is_single_paragraph)
    )


def _keep_with_siblings(best: Element, page: Page) -> None:
    def should_keep_sibling(sibling: Element, index: int) -> bool:
        matches_best = (sibling.tag, sibling.names.words) == (
            best.tag,
            best.names.words,
        )
        min_ratio = (
            SIBLING_SCORE_RATIO
            if matches_best or sibling.is_content
            else NON_SIBLING_SCORE_RATIO
        )
        meets_threshold = (
            sibling.own_points * (1 - sibling.link_density) >= min_ratio * top_score
        )
        if best.is_article:
            is_teaser = (
                best.holds_headline
                and sibling.opening_tag in HEADING_TAGS
                and sibling.links
            )
            return meets_threshold and sibling.tag == best.tag and not is_teaser
        if sibling.tag in HEADING_TAGS:
            return index < best_index
        if sibling.tag in PROSE_TAGS and headline_index < index < best_index:
            return True
        if sibling.tag in PROSE_TAGS and not best.is_content:
            return sibling.chars >= STANDALONE_PARAGRAPH_CHARS
        return meets_threshold or (
            matches_best and (bool(best.names.words) or best.tag == "section")
        )

    def is_menu(element: Element) -> bool:
        if (
            element.link_density <= MENU_LINK_DENSITY
            or element.tag not in _CONTAINER_TAGS
        ):
            return False
        may_be_citations = (
            best.tag == "article" or element.outward_links > element.links / 2
        )
        return not (
            may_be_citations and element.link_chars >= CITATION_CHARS * element.links
        )

    top_score = max(
        element.points * (1 - element.link_density) for element in page.elements
    )
    best_index = page.elements.index(best)
    headline_indices = (
        index
        for index, element in enumerate(page.elements)
        if element.tag == "h1" and element.parent is best.parent
    )
    has_own_heading = best.opening_tag in HEADING_TAGS
    headline_index = (
        best_index if has_own_heading else next(headline_indices, best_index)
    )
    best.kept = best.link_density < 1
    for index, element in enumerate(page.elements[1:], start=1):
        if element is not best and not is_menu(element):
            is_eligible_sibling = (
                element.parent is best.parent
                and element.link_density <= MENU_LINK_DENSITY
            )
            element.kept = element.parent.kept or (
                is_eligible_sibling and should_keep_sibling(element, index)
            )


def _strip_trailing_replies(blocks: list[Block]) -> list[Block]:
    """Remove a trailing comment thread, provided that article prose precedes it."""

    def is_reply(block: Block) -> bool:
        for _, ancestor in zip(ANCESTOR_SCORE_WEIGHTS, block.owner.lineage()):
            if (
                ancestor.tag != "li"
                and _is_post(ancestor)
                and ancestor.parent.posts >= MIN_THREAD_POSTS
            ):
                return ancestor.chars >= FULL_PARAGRAPH_CHARS * (ancestor.blocks - 1)
        return False

    cutoff = len(blocks)
    for index in reversed(range(len(blocks))):
        block = blocks[index]
        is_thread_heading = (
            index + 1 == cutoff < len(blocks) and block.owner.tag in HEADING_TAGS
        )
        if is_reply(block) or is_thread_heading:
            cutoff = index
        elif len(block.text) >= STANDALONE_PARAGRAPH_CHARS:
            return blocks[:cutoff]
    return blocks
