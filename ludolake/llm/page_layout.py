"""Detect boilerplate, link lists and comment threads from a page's DOM structure.

Tag paths alone cannot distinguish these from an article: a long comment looks like a paragraph,
and two columns may share the same path. Detection therefore uses the element tree.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence

from ludolake.llm.html_blocks import Block, Element
from ludolake.llm.page_labels import (
    ARTICLE_WORDS,
    HEADER_WORDS,
    find_boilerplate_markers,
    tokenize_label,
)

HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
ENTRY_TAGS = frozenset({"article", "div", "section"})

# Minimum length of a prose block. Shorter blocks may be names, dates or captions.
PROSE_CHARS = 60


def drop_boilerplate(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> list[Block]:
    """Drop blocks inside elements whose markup identifies them as boilerplate.

    A page-level wrapper may be named after its sidebar, or be a form. It is kept if it contains
    the ``main`` element, or a title and more text than there is outside all flagged elements.
    """
    paths = {element.path for element in elements}
    markers = {path: find_boilerplate_markers(path.tag, path.label) for path in paths}
    text_lengths = _subtree_text_lengths(blocks, elements)
    title_ancestors, main_ancestors = (
        _find_elements_containing(elements, tag) for tag in ("h1", "main")
    )
    flagged = _with_descendants(elements, lambda element: markers[element.path])
    unflagged_length = sum(
        len(block.text) for block in blocks if block.element not in flagged
    )

    def is_boilerplate(element: Element) -> bool:
        path = element.path
        if not markers[path] or element in main_ancestors:
            return False
        if markers[path] & HEADER_WORDS:
            article_markers = (
                tokenize_label(f"{path.parent.label} {path.label}") & ARTICLE_WORDS
            )
            return not (element in title_ancestors and (path.marked or article_markers))
        return not (
            element in title_ancestors and text_lengths[element] > unflagged_length
        )

    boilerplate = _with_descendants(elements, is_boilerplate)
    return [block for block in blocks if block.element not in boilerplate]


def drop_link_blocks(blocks: Sequence[Block]) -> list[Block]:
    """Drop link-only blocks and same-path siblings with link density above 2/3, except titles."""
    link_excess = Counter()
    for block in blocks:
        link_excess[block.element.parent, block.path] += 3 * block.link_chars - 2 * len(
            block.text
        )
    return [
        block
        for block in blocks
        if block.path.tag == "h1"
        or (
            block.link_chars < len(block.text)
            and link_excess[block.element.parent, block.path] <= 0
        )
    ]


def drop_comments_and_teasers(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> list[Block]:
    """Drop the comments and teasers that follow the start of the article.

    These are detected as same-path siblings in a separate wrapper, each with a byline followed by
    prose. If no prose precedes them, as in a forum, they are the main content and are kept.
    """
    title_indices = (
        index for index, block in enumerate(blocks) if block.path.tag == "h1"
    )
    start = next(title_indices, 0)
    prose_indices = [
        i for i in range(start, len(blocks)) if len(blocks[i].text) >= PROSE_CHARS
    ]
    first_block = _first_block_indices(blocks, range(len(blocks)))
    first_prose = _first_block_indices(blocks, prose_indices)

    def is_comment_or_teaser(element: Element) -> bool:
        if element not in first_prose or first_block[element] <= prose_indices[0]:
            return False
        leading_block = blocks[first_block[element]]
        is_byline = (
            leading_block.path.tag not in HEADING_TAGS or leading_block.link_chars
        )
        is_wrapped = first_block[element.parent] > prose_indices[0]
        has_short_lead = first_block[element] < first_prose[element]
        return element.path.tag == "article" or bool(
            is_wrapped and has_short_lead and is_byline
        )

    sibling_flags = defaultdict(list)
    for element in first_block:
        if element.path.tag in ENTRY_TAGS:
            sibling_flags[element.parent, element.path].append(
                is_comment_or_teaser(element)
            )
    threads = {
        key
        for key, flags in sibling_flags.items()
        if sum(flags) > max(1, len(flags) / 2)
    }
    thread_elements = _with_descendants(
        elements, lambda el: (el.parent, el.path) in threads
    )
    return [block for block in blocks if block.element not in thread_elements]


def find_article_elements(
    title: Block, body: Sequence[Block], elements: Sequence[Element]
) -> set[Element]:
    """Return the smallest subtree that contains the title and most of the body text.

    Its root is never just part of an ``article``, nor one of several body sections that share the
    same path and classes.
    """
    text_lengths = _subtree_text_lengths(body, elements)
    sibling_counts = Counter(
        (el.parent, el.path, el.classes) for el in elements if text_lengths[el]
    )

    def is_body_container(element: Element) -> bool:
        is_named = element.classes or element.path.tag == "section"
        is_fragment = (
            is_named
            and sibling_counts[element.parent, element.path, element.classes] > 1
        )
        return 2 * text_lengths[element] > text_lengths[elements[0]] and not is_fragment

    containers = [
        element for element in title.element.lineage() if is_body_container(element)
    ]
    article = next((el for el in containers if el.path.tag == "article"), containers[0])
    return _with_descendants(elements, lambda element: element is article)


def find_semantic_container_elements(
    block: Block, elements: Sequence[Element]
) -> set[Element]:
    """Return a block's nearest enclosing ``article`` or ``main``, if any, and its descendants."""
    containers = (
        el for el in block.element.lineage() if el.path.tag in ("article", "main")
    )
    nearest = next(containers, None)
    return _with_descendants(elements, lambda element: element is nearest)


def _first_block_indices(
    blocks: Sequence[Block], indices: Iterable[int]
) -> dict[Element, int]:
    """Map each element to the first of the ascending ``indices`` whose block it contains."""
    first_indices = {}
    for index in indices:
        for element in blocks[index].element.lineage():
            if element in first_indices:
                break
            first_indices[element] = index
    return first_indices


def _subtree_text_lengths(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> Counter[Element]:
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.element] += len(block.text)
    for element in reversed(elements[1:]):
        text_lengths[element.parent] += text_lengths[element]
    return text_lengths


def _find_elements_containing(elements: Sequence[Element], tag: str) -> set[Element]:
    ancestors = set()
    for element in reversed(elements[1:]):
        if element.path.tag == tag or element in ancestors:
            ancestors.add(element.parent)
    return ancestors


def _with_descendants(
    elements: Sequence[Element], predicate: Callable[[Element], object]
) -> set[Element]:
    selected = set()
    for element in elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected
