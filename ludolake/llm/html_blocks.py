"""Parse HTML into text blocks, each with its tag path from the document root."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from ludolake.llm.page_labels import is_inline_boilerplate, get_element_label

# Block-level elements, according to the HTML standard's default style sheet.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that contain code, form controls or media fallback content.
INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
DOCUMENT_TAGS = frozenset({"html", "head", "body"})

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile("<[A-Za-z/!]")


@dataclass(eq=False, slots=True)
class TagPath:
    """A node in the tag path tree, shared by elements with the same ancestry, tag and label.

    ``marked`` is true for ``article`` and ``main`` elements and their descendants.
    """

    tag: str = ""
    label: str = ""
    parent: "TagPath | None" = None
    depth: int = 0
    marked: bool = False
    children: dict[tuple[str, str], "TagPath"] = field(default_factory=dict)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element or the document root."""

    path: TagPath
    parent: "Element | None" = None
    classes: str = ""

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, up to the root."""
        element = self
        while element is not None:
            yield element
            element = element.parent


@dataclass(eq=False, slots=True)
class Block:
    """Decoded, whitespace-normalized text. ``link_chars`` counts the characters inside links."""

    element: Element
    text: str
    link_chars: int

    @property
    def path(self) -> TagPath:
        return self.element.path


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible blocks and all elements in document order. Tolerates malformed markup."""
    if truncated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    parser = _BlockParser()
    # The standard library parser rejects unknown marked sections, whereas browsers skip them.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements = [Element(TagPath())]
        # Stack of open elements: (tag, enclosing block element, whether its text is hidden).
        self._open = [("", self.elements[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.end_block()
        attributes = {name: value or "" for name, value in attrs}
        if (
            tag in VOID_TAGS
            or tag in DOCUMENT_TAGS
            or (tag == "a" and "href" not in attributes)
        ):
            return
        while (
            tag in IMPLICITLY_CLOSED_BY.get(self._block_tag(), ())
            and not self._in_unseen_element()
        ):
            self.handle_endtag(self._block_tag())
        _, element, is_hidden = self._open[-1]
        is_hidden = is_hidden or tag in INVISIBLE_TAGS or _is_hidden(attributes)
        if tag in BLOCK_TAGS and not self._in_unseen_element():
            self.end_block()
            element = Element(
                _get_or_create_child_path(element.path, tag, attributes),
                element,
                attributes.get("class", ""),
            )
            self.elements.append(element)
        else:
            is_hidden = is_hidden or is_inline_boilerplate(
                tag, get_element_label(attributes)
            )
        self._open.append((tag, element, is_hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1][1] is not self._open[-2][1]:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _in_unseen_element(self) -> bool:
        return self._open[-1][2] and any(self._open_tags[tag] for tag in INVISIBLE_TAGS)

    def _block_tag(self) -> str:
        return self._open[-1][1].path.tag


def _get_or_create_child_path(
    parent: TagPath, tag: str, attributes: dict[str, str]
) -> TagPath:
    key = tag, get_element_label(attributes)
    if key not in parent.children:
        in_semantic_container = parent.marked or tag in ("article", "main")
        parent.children[key] = TagPath(
            *key, parent, parent.depth + 1, in_semantic_container
        )
    return parent.children[key]


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )
