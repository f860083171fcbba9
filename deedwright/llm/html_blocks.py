"""Parse possibly malformed HTML into text blocks, each linked to its ancestor elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements whose content is not markup and is never rendered as text.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Inline elements continue the current block. All other elements are block boundaries.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
# Start tag -> (open siblings it implicitly closes, ancestors that limit the search scope).
_SIBLING_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
# Elements implicitly closed by any block-level start tag.
_TAGS_CLOSED_BY_BLOCKS = frozenset("p head".split())
_MAX_SIBLING_DEPTH = 16

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# No code point is this large, and Python refuses to parse integers with thousands of digits.
_OVERSIZED_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_ATTRIBUTES = frozenset("class id role itemprop".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """A block-level element, with its ``parent`` index and the words in its class, id or role."""

    tag: str
    parent: int
    names: tuple[str, ...] = ()
    is_hidden: bool = False


@dataclass(slots=True)
class Block:
    """A leaf text block, with the index of its enclosing ``element`` and its link density."""

    text: str
    element: int
    link_share: float


@dataclass(slots=True)
class Page:
    """Elements and blocks in document order. Element 0 is a synthetic root for the whole page."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(source: str) -> Page:
    """Parse any string in linear time, ignoring unmatched end tags and inferring missing ones.

    Character references are decoded, and whitespace within a block (including ``<br>``) is
    collapsed to a single space.
    """
    builder, position = _PageBuilder(), 0
    while markup := _MARKUP.search(source, position):
        if markup.start() > position:
            builder.add_text(source[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
        else:
            builder.start(tag, attributes)
    builder.add_text(source[position:])
    builder.end_block()
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page([Element("", -1)], [])
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        # Depth of the open element stack when the current link started, or 0 outside a link.
        self.link_depth = 0

    def add_text(self, raw: str) -> None:
        text = (
            html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", raw))
            if "&" in raw
            else raw
        )
        self.pieces.append(text)
        if self.link_depth:
            self.link_chars += len(text.strip()) + 1

    def end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            self.page.blocks.append(
                Block(text, self.open[-1], min(self.link_chars / len(text), 1))
            )
        self.pieces, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.pieces.append(" ")
        elif tag == "a":
            self.link_depth = len(self.open) if "href" in attributes.lower() else 0
        elif tag not in _INLINE_TAGS:
            self.end_block()
            self._imply_ends(tag)
            if tag not in _VOID_TAGS and not attributes.endswith("/"):
                self.page.elements.append(
                    _build_element(tag, self.open[-1], attributes)
                )
                self.open.append(len(self.page.elements) - 1)
                self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        elif self.open_tags.get(tag):
            self.end_block()
            while self._pop() != tag:
                pass

    def _imply_ends(self, tag: str) -> None:
        if self.page.elements[self.open[-1]].tag in _TAGS_CLOSED_BY_BLOCKS:
            self._pop()
        if tag in _SIBLING_CLOSE_RULES:
            sibling_tags, scope_tags = _SIBLING_CLOSE_RULES[tag]
            for index in reversed(self.open[-_MAX_SIBLING_DEPTH:]):
                if (open_tag := self.page.elements[index].tag) in sibling_tags:
                    self.end(open_tag)
                if open_tag in sibling_tags or open_tag in scope_tags:
                    break

    def _pop(self) -> str:
        tag = self.page.elements[self.open.pop()].tag
        self.open_tags[tag] -= 1
        if self.link_depth > len(self.open):
            self.link_depth = 0
        return tag


def _build_element(tag: str, parent: int, attributes: str) -> Element:
    element = Element(tag, parent)
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name = name.lower()
        if name in _NAME_ATTRIBUTES:
            element.names += tuple(word.lower() for word in _NAME_WORD.findall(value))
        elif name == "style":
            element.is_hidden |= bool(_HIDDEN_STYLE.search(value))
        else:
            element.is_hidden |= name == "hidden" or (
                name == "aria-hidden" and "true" in value
            )
    return element
