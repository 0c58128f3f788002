"""Extract the main text of web pages using the text and punctuation ratios of tag paths.

See Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios" (2013). Article blocks share a few
tag paths with long, punctuated text. Boilerplate such as menus and notices uses other paths.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from ludolake.llm.frames import text_or_empty, with_struct_fields
from ludolake.llm.html_blocks import Block, Element, TagPath, parse_blocks
from ludolake.llm.page_layout import (
    HEADING_TAGS,
    PROSE_CHARS,
    find_article_elements,
    find_semantic_container_elements,
    drop_boilerplate,
    drop_link_blocks,
    drop_comments_and_teasers,
)
from ludolake.llm.texts import make_struct_array, text_blocks

THRESHOLD = 0.2
BLOCK_BYTES = 4 * 2**20

# Gaussian weights for neighbouring blocks, keyed by offset in document order.
NEIGHBOUR_WEIGHTS = {
    offset: math.exp(-(offset**2) / 18) for offset in range(-4, 5) if offset
}
# Decay factors for a score propagating out of and into a container, respectively.
LEAVING, ENTERING = 0.1, 0.6
CONTAINER_TAGS = frozenset({"article", "div", "main", "section", "td"})

# The first paragraphs after the title to reach this fraction of the best score count as the body.
BODY_SHARE = 0.5

_PUNCTUATION = re.compile("[.,;:!?、。！，？،؟।]")


def extract_main_text(pages_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Apply :func:`extract_page_text` to ``html``, adding ``text`` and its length ``n_chars``.

    Pages are processed independently, so there is no shuffle and no host becomes a hot key.

    Edge cases: null, empty or boilerplate-only HTML yields an empty string. Malformed markup is
    parsed on a best-effort basis, and long pages are not truncated. Tied paths are both kept. Ids
    and URLs may be null or duplicated. Empty input returns no rows. Existing columns with the
    output names are replaced; all others are preserved.
    """

    @arrow_udf("text string, n_chars long")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in text_blocks(batches, BLOCK_BYTES):
            texts = [extract_page_text(html, threshold) for html in block.to_pylist()]
            yield make_struct_array(
                text=pa.array(texts), n_chars=pa.array(map(len, texts), pa.int64())
            )

    return with_struct_fields(
        pages_df, extract(make_valid_utf8(text_or_empty("html"))), ["text", "n_chars"]
    )


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the text of blocks whose path scores at least ``threshold`` times the best score.

    Blocks are joined with two newlines. The best score grows with the square root of its path's
    block count, so the cutoff inside the article is normalized to a single block. This prevents a
    long body from pushing the surrounding text below the cutoff.
    """
    blocks, elements = parse_blocks(html)
    blocks = drop_link_blocks(
        drop_comments_and_teasers(drop_boilerplate(blocks, elements), elements)
    )
    if not blocks:
        return ""
    title, blocks, article_blocks = _find_titled_section(blocks, elements)
    blocks_by_path = _group_by_path(blocks)
    article_paths = {block.path for block in article_blocks}
    scores = _smooth_scores(
        _score_paths(blocks_by_path), [block.path for block in blocks], article_paths
    )
    best_path = max(scores, key=scores.get)
    min_score = threshold * scores[best_path]
    min_article_score = min_score / math.sqrt(len(blocks_by_path[best_path]))
    return "\n\n".join(
        block.text
        for block in blocks
        if block is title
        or scores[block.path]
        >= (min_article_score if block in article_blocks else min_score)
    )


def _find_titled_section(
    blocks: list[Block], elements: Sequence[Element]
) -> tuple[Block | None, list[Block], set[Block]]:
    """Return the title preceding the best path, its section's blocks, and the article's blocks.

    If there is no unique title, all blocks are kept and the article starts at the highest-level
    heading preceding the best path.
    """
    blocks_by_path = _group_by_path(blocks)
    scores = _score_paths(blocks_by_path)
    best_path = max(scores, key=scores.get)
    main_index = blocks.index(
        max(blocks_by_path[best_path], key=lambda block: len(block.text))
    )
    main_block = blocks[main_index]
    semantic_elements = find_semantic_container_elements(main_block, elements)
    article_blocks = {block for block in blocks if block.element in semantic_elements}
    title = next(
        (block for block in reversed(blocks[:main_index]) if block.path.tag == "h1"),
        None,
    )
    if title is None or len(blocks_by_path[title.path]) > 1:
        preceding_blocks = reversed(
            blocks[: blocks.index(blocks_by_path[best_path][0])]
        )
        if headings := [
            block for block in preceding_blocks if block.path.tag in HEADING_TAGS
        ]:
            heading = min(headings, key=lambda block: block.path.tag)
            article_elements = find_article_elements(
                heading, blocks_by_path[best_path], elements
            )
            # A heading in a sibling container of the body applies only to that container.
            if heading.element.parent in main_block.element.lineage():
                article_blocks |= _inside(article_elements, heading, main_block, blocks)
        return None, blocks, article_blocks

    def is_body(path: TagPath) -> bool:
        return path is best_path or (
            len(blocks_by_path[path]) > 1
            and scores[path] >= BODY_SHARE * scores[best_path]
        )

    title_index = blocks.index(title)
    body_start = next(
        i for i in range(title_index, main_index + 1) if is_body(blocks[i].path)
    )
    body_blocks = blocks_by_path[blocks[body_start].path]
    intro_blocks = blocks[title_index + 1 : body_start]
    article_elements = find_article_elements(title, body_blocks, elements)
    # Treat a page-wide title as the site name if the prose starts under its own heading.
    has_heading = bool(intro_blocks) and intro_blocks[-1].path.tag in HEADING_TAGS
    if (
        elements[0] in article_elements
        and has_heading
        and all(len(b.text) < PROSE_CHARS for b in intro_blocks)
    ):
        title, article_elements = intro_blocks[-1], find_article_elements(
            intro_blocks[-1], body_blocks, elements
        )
    article_blocks |= _inside(article_elements, title, main_block, blocks)
    return (
        title,
        [block for block in blocks if block.element in article_elements],
        article_blocks,
    )


def _inside(
    article_elements: set[Element], title: Block, main_block: Block, blocks: list[Block]
) -> set[Block]:
    """Return the blocks of the article that contains ``title`` and the body's ``main_block``.

    A non-semantic wrapper around the whole page does not delimit the article. In that case, the
    article runs from the title to the end of the body, including any trailing prose that is not
    in a separate container.
    """
    article_blocks = {block for block in blocks if block.element in article_elements}
    if len(article_blocks) < len(blocks) or all(
        block.path.marked for block in article_blocks
    ):
        return article_blocks
    ancestors = set(main_block.element.lineage())

    def continues_body(block: Block) -> bool:
        is_unwrapped = (
            block.element.parent in ancestors and block.path.tag not in CONTAINER_TAGS
        )
        return block.path is main_block.path or (
            is_unwrapped and len(block.text) >= PROSE_CHARS
        )

    last_index = max(i for i, block in enumerate(blocks) if continues_body(block))
    return set(blocks[blocks.index(title) : last_index + 1])


def _group_by_path(blocks: Sequence[Block]) -> dict[TagPath, list[Block]]:
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    return blocks_by_path


def _score_paths(blocks_by_path: dict[TagPath, list[Block]]) -> dict[TagPath, float]:
    """Score paths by text density, penalizing those outside ``article`` or ``main`` if present."""
    outside_weight = LEAVING if any(path.marked for path in blocks_by_path) else 1
    return {
        path: _text_density_score(blocks) * (1 if path.marked else outside_weight)
        for path, blocks in blocks_by_path.items()
    }


def _text_density_score(blocks: Sequence[Block]) -> float:
    """Return the geometric mean of non-link length and punctuation count, total and per block."""
    length = max(sum(len(block.text) - block.link_chars for block in blocks), 1)
    punct_count = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    return (
        length * (length / len(blocks)) * punct_count * (punct_count / len(blocks))
    ) ** 0.25


def _smooth_scores(
    raw_scores: dict[TagPath, float],
    ordered_paths: Sequence[TagPath],
    article_paths: set[TagPath],
) -> dict[TagPath, float]:
    """Raise each path's score towards its neighbours' in the page, weighted by tree proximity.

    This retains headings, lists and quotations along with the surrounding paragraphs. Paths in
    ``article_paths`` belong to one article, so scores propagate between them with no nesting decay.
    """
    ordered_paths = [path for path, _ in groupby(ordered_paths)]
    scores = {path: raw_scores[path] for path in ordered_paths}
    for index, path in enumerate(ordered_paths):
        for offset, weight in NEIGHBOUR_WEIGHTS.items():
            if 0 <= index + offset < len(ordered_paths):
                neighbour = ordered_paths[index + offset]
                if (weighted_score := weight * raw_scores[neighbour]) > scores[path]:
                    affinity = (
                        1
                        if path in article_paths and neighbour in article_paths
                        else _path_affinity(neighbour, path)
                    )
                    scores[path] = max(scores[path], weighted_score * affinity)
    return scores


def _path_affinity(source: TagPath, target: TagPath) -> float:
    """Return the fraction of a score that propagates from ``source`` to ``target``."""
    num_exited, num_entered = 0, 0
    while source is not target:
        if source.depth >= target.depth:
            num_exited += source.tag in CONTAINER_TAGS and bool(source.children)
            source = source.parent
        else:
            num_entered += target.tag in CONTAINER_TAGS
            target = target.parent
    # No decay if the lowest common ancestor is an article: its content is related despite nesting.
    return 1 if source.tag == "article" else LEAVING**num_exited * ENTERING**num_entered
