"""Parse possibly malformed HTML into a tree of block elements whose leaves are the visible text blocks."""

from __future__ import annotations

import re
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new text block. All others are treated as inline.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Raw text elements (content is neither markup nor visible text), ignored controls, and void elements (no end tag).
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to (open tags it implicitly closes, container tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "script": "src",
}
# As in browsers, elements nested deeper than this become siblings.
_MAX_DEPTH = 100

_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_RE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}(?=[\s/>])|\Z") for tag in _RAW_TEXT_TAGS
}
_NUMERIC_CHARREF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text block if the tag is ``TEXT_TAG``. ``link_chars`` counts characters inside links."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def blocks(self) -> list[Node]:
        return [node for node in self.walk() if node.text]


@dataclass
class Page:
    body: Node = field(default_factory=lambda: Node("body"))
    title: str = ""
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[tuple[str, str]] = field(default_factory=list)


def parse_html(html: str) -> Page:
    """Parse HTML, decoding character references, collapsing whitespace and dropping hidden elements. Never raises."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_RE.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, raw_attrs = markup.groups()
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag := tag.lower(), raw_attrs)
            if tag in _RAW_TEXT_TAGS and not raw_attrs.endswith("/"):
                end = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                if tag == "title" and not builder.page.title:
                    builder.page.title = " ".join(
                        _unescape_html(html[position:end]).split()
                    )
                position = end
    builder.add_text(html[position:])
    builder.end_block()
    return builder.page


def _unescape_html(text: str) -> str:
    """Decode character references, first shortening numeric ones to equivalents within Python's int digit limit."""
    return unescape(_NUMERIC_CHARREF_RE.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self):
        self.page = Page()
        self._open = [self.page.body]
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._hidden: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._hidden:
            self._pieces.append(text := _unescape_html(text))
            if self._in_link:
                self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._open[-1].children.append(
                    Node(
                        TEXT_TAG, text=text, link_chars=min(self._link_chars, len(text))
                    )
                )
            self._pieces, self._link_chars = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        attrs = {
            name.lower(): _unescape_html("".join(values))
            for name, *values in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        if url := attrs.get(_LINK_ATTRIBUTES.get(tag)):
            self.page.links.append((tag, url.strip()))
        if tag == "meta":
            self.page.metas.append(attrs)
        elif (
            self._hidden
            or tag in _IGNORED_TAGS
            or (attrs and tag not in ("html", "body") and _is_hidden(attrs))
        ):
            if (
                tag not in _VOID_TAGS
                and not raw_attrs.endswith("/")
                and len(self._hidden) < _MAX_DEPTH
            ):
                self._hidden.append(tag)
        elif tag in _BLOCK_TAGS:
            self._open_block(Node(tag, attrs))
        elif tag == "a":
            self._in_link = "href" in attrs
        elif tag == "br":
            self._pieces.append(" ")

    def close(self, tag: str) -> None:
        if tag in self._hidden:
            while self._hidden.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()
            if self._close_nearest(HEADING_TAGS if tag in HEADING_TAGS else (tag,)):
                self._hidden.clear()
                self._in_link = False

    def _open_block(self, node: Node) -> None:
        self.end_block()
        if (
            self._open[-1].tag == "p"
            or self._open[-1].tag in HEADING_TAGS
            or len(self._open) >= _MAX_DEPTH
        ):
            self._open.pop()
        if node.tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[node.tag])
        if node.tag not in _VOID_TAGS:
            self._open[-1].children.append(node)
            self._open.append(node)

    def _close_nearest(
        self, tags: Container[str], container_tags: Container[str] = ()
    ) -> bool:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                del self._open[depth:]
                return True
            if self._open[depth].tag in container_tags:
                break
        return False


def _is_hidden(attrs: dict[str, str]) -> bool:
    hidden_by_style = "style" in attrs and _HIDDEN_STYLE_RE.search(attrs["style"])
    return (
        bool(hidden_by_style) or "hidden" in attrs or attrs.get("aria-hidden") == "true"
    )
