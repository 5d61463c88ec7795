"""A lenient HTML parser and element tree. All traversal is iterative, so deeply nested pages are safe."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that delimit a text block.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
# Start tag -> (open tags it implicitly closes, scope tags that prevent this if they were opened more recently).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}
# Valid code points have fewer than eight digits, and int() raises on strings with several thousand digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")


class Element:
    """An HTML element with its tag, attributes and children (elements or decoded text)."""

    __slots__ = ("tag", "attributes", "parent", "children")

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Element | None
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self):
        super().__init__()
        self.elements = [Element("html", {}, None)]
        self._open = self.elements.copy()
        self._depths: dict[str, list[int]] = defaultdict(list)

    def _depth(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _close(self, tag: str) -> None:
        if self._depths[tag]:
            self._close_from(self._depths[tag][-1])

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag not in _HEAD_TAGS:
            self._close("head")
        if tag in BLOCK_TAGS and tag != "br":
            self._close("p")
        if tag in _IMPLIED_END_TAGS and self._depth(
            _IMPLIED_END_TAGS[tag][0]
        ) > self._depth(_IMPLIED_END_TAGS[tag][1]):
            self._close_from(self._depth(_IMPLIED_END_TAGS[tag][0]))
        element = Element(tag, dict(attributes), self._open[-1])
        self._open[-1].children.append(element)
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self._depths["p"]:
            self.handle_starttag("br", [])
        elif tag not in ("body", "html"):
            self._close(tag)

    def handle_data(self, text: str) -> None:
        self._open[-1].children.append(text)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)


def parse(html: str) -> list[Element]:
    """Parse a page and return its elements in document order, starting with the root.

    Missing end tags are inferred and unmatched ones are ignored. As in a browser, an unterminated comment or tag
    consumes the rest of the input, and an invalid character reference decodes to the replacement character.
    """
    builder = _TreeBuilder()
    builder.feed(
        _LONG_CHAR_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
    )
    if not _MARKUP_START.match(builder.rawdata):
        builder.close()
    return builder.elements


def inline_text(element: Element) -> str:
    """Return an element's text, excluding nested blocks, with whitespace collapsed."""
    fragments, stack = [], element.children[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            fragments.append(node)
        elif node.tag not in BLOCK_TAGS:
            stack += reversed(node.children)
    return " ".join("".join(fragments).split())


def iter_text_blocks(
    root: Element, excluded: set[Element]
) -> Iterator[tuple[Element, str, int]]:
    """Yield (element, text, link text length) for each non-empty text block under `root`, in document order."""
    fragments, link_chars, current_block = [], 0, root
    stack: list[tuple[Element | str | None, Element, bool]] = [
        (None, root, False),
        (root, root, False),
    ]
    while stack:
        node, block, in_link = stack.pop()
        if node is None:
            if text := " ".join("".join(fragments).split()):
                yield current_block, text, min(link_chars, len(text))
            fragments, link_chars = [], 0
        elif isinstance(node, str):
            fragments.append(node)
            current_block = block
            link_chars += len(node.strip()) if in_link else 0
        else:
            boundary = [(None, block, in_link)] if node.tag in BLOCK_TAGS else []
            block, in_link = (
                node if boundary else block
            ), in_link or node.tag == "a" and "href" in node.attributes
            children = () if node in excluded else reversed(node.children)
            stack += [
                *boundary,
                *((child, block, in_link) for child in children),
                *boundary,
            ]
