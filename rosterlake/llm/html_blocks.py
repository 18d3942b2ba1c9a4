"""Parse HTML into visible text blocks linked to the element tree. Accepts any malformed input."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Tags grouped by how HTML handles them.
_RAW_TEXT = "script style title textarea noscript iframe noembed noframes".split()
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
} | dict.fromkeys(HEADINGS, HEADINGS)

_MARKUP = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*+) >?
           | !--(?:-?>|.*?(?:-->|\Z))
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `box` is its nearest block-level ancestor, or itself if block-level."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    box: "Element | None" = None
    is_hidden: bool = False
    is_in_link: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with its link density (`link_share`)."""

    text: str
    link_share: float
    element: Element


def parse_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Return a page's non-empty text blocks and its elements, both in document order."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(page, position):
        builder.add_text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, raw_attrs = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            builder.close(tag)
        elif tag in _RAW_TEXT_ENDS:
            position = _RAW_TEXT_ENDS[tag].search(page, position).end()
        elif tag:
            builder.open(tag, raw_attrs)
    builder.add_text(page[position:])
    builder.end_block()
    return builder.blocks, builder.elements


class _TreeBuilder:
    """Parser state: the stack of open elements and the text buffered for the current block."""

    def __init__(self):
        self._current = Element("", {})
        self._current.box = self._current
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = self._length = 0
        self._holder = self._current
        self.blocks: list[Block] = []
        self.elements = [self._current]

    def add_text(self, raw_text: str) -> None:
        if not raw_text or self._current.is_hidden:
            return
        self._pieces.append(text := html.unescape(raw_text))
        if length := len(text.strip()):
            is_single_element = not self._length or self._holder is self._current
            self._holder = self._current if is_single_element else self._current.box
            self._length += length
            self._linked += length * self._current.is_in_link

    def end_block(self) -> None:
        if self._length:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(Block(text, self._linked / self._length, self._holder))
        self._pieces.clear()
        self._linked = self._length = 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self.add_text(" ")
            return
        is_inline = tag in _INLINE or tag in _NON_TEXT_TAGS
        if not is_inline and not self._current.is_hidden:
            self.end_block()
        while self._is_ended_by(tag):
            self._pop_through(self._current.box.tag)
        if tag in _VOID or tag in _NON_TEXT_TAGS and raw_attrs.endswith("/"):
            return
        matches = _ATTRIBUTE.findall(raw_attrs) if raw_attrs else ()
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        parent = self._current
        element = Element(tag, attributes, parent)
        element.box = parent.box if is_inline else element
        element.is_hidden = (
            parent.is_hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        )
        element.is_in_link = parent.is_in_link or tag == "a" and "href" in attributes
        self._current = element
        self._open_tags[tag] += 1
        self.elements.append(element)

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            closed = self._pop_through(tag)
            if closed.box is closed and not closed.is_hidden:
                self.end_block()
        elif tag in ("p", "br"):
            self.end_block()

    def _is_ended_by(self, tag: str) -> bool:
        box = self._current.box
        if (
            tag in _INLINE
            or tag in _NON_TEXT_TAGS
            or self._current.is_hidden != box.is_hidden
        ):
            return False
        return box.tag == "p" or box.tag in _IMPLIED_END_TAGS.get(tag, ())

    def _pop_through(self, tag: str) -> Element:
        while True:
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return closed


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attributes.get("style", "")) is not None
    )
