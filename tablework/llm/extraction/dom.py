"""Parse HTML into a tree of block elements with visible text blocks as leaves. Malformed markup is tolerated."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

TEXT_TAG = "#text"
ROOT_TAG = "#root"

# Elements that start a new text block.
BLOCK_TAGS = """
    address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section summary table td th tr ul
""".split()

_BLOCKS = frozenset(BLOCK_TAGS)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Void elements, plus the document structure tags html, head and body.
_UNPAIRED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Raw text elements, whose content is neither parsed as markup nor treated as visible text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADINGS | {"p"}, _HEADINGS),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Used to drop leading zeros and excess digits from character references, as Python limits digits in int conversion.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_NAMING_ATTRIBUTES = ("class", "id", "itemprop", "role")


class Node(NamedTuple):
    """An element or a text block. ``names`` holds the class, id, itemprop and role values. Parents precede children.

    A text block contained entirely in inline elements with such attributes inherits the first one's ``names``.
    """

    parent: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_depth: int
    inline_names: str
    in_link: bool
    hidden: bool


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first, decoding character references and collapsing whitespace."""
    builder, position = _TreeBuilder(), 0
    html = html.removeprefix("\ufeff")
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag == "br":
            builder.add_text(" ")
        elif tag == "hr":
            builder.end_block()
        elif closing_slash:
            builder.close(tag)
        elif attributes.endswith("/") and (
            tag in _RAW_TEXT_END_PATTERNS or tag in _INVISIBLE_TAGS
        ):
            continue
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag and tag not in _UNPAIRED_TAGS:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, ROOT_TAG)]
        self._stack = [_OpenElement(ROOT_TAG, 0, 0, "", False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pending: list[tuple[str, _OpenElement]] = []

    def add_text(self, raw: str) -> None:
        if not self._stack[-1].hidden and (self._pending or raw.strip()):
            text = (
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._pending.append((text, self._stack[-1]))

    def end_block(self) -> None:
        pending, self._pending = self._pending, []
        if pending and (
            text := " ".join("".join([fragment for fragment, _ in pending]).split())
        ):
            link_chars = sum(
                [
                    len(fragment.strip())
                    for fragment, element in pending
                    if element.in_link
                ]
            )
            names = [
                element.inline_names
                for fragment, element in pending
                if not fragment.isspace()
            ]
            self.nodes.append(
                Node(
                    self._stack[-1].node,
                    TEXT_TAG,
                    names[0] if all(names) else "",
                    text,
                    link_chars,
                )
            )

    def open(self, tag: str, attributes: str) -> None:
        names, hidden = _parse_attributes(attributes) if attributes else ("", False)
        if tag in _BLOCKS:
            self.end_block()
            while (
                open_tag := self.nodes[self._stack[-1].node].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self._stack[-1].block_depth)
        _, node, block_depth, inline_names, in_link, parent_hidden = self._stack[-1]
        if tag in _BLOCKS:
            self.nodes.append(Node(node, tag, names))
            node = len(self.nodes) - 1
            block_depth = len(self._stack)
            inline_names = ""
            names = ""
        self._depths[tag].append(len(self._stack))
        is_link = tag == "a" and "href" in attributes.lower()
        hidden = parent_hidden or hidden or tag in _INVISIBLE_TAGS
        self._stack.append(
            _OpenElement(
                tag,
                node,
                block_depth,
                inline_names or names,
                in_link or is_link,
                hidden,
            )
        )

    def close(self, tag: str) -> None:
        """Handle an end tag, ignoring unmatched tags and those of inline elements opened outside the current block."""
        depths = self._depths[tag]
        if tag in _BLOCKS and (depths or tag == "p"):
            self.end_block()
        if depths and (
            tag in _BLOCKS
            or tag in _INVISIBLE_TAGS
            or depths[-1] > self._stack[-1].block_depth
        ):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's space-joined class, id, itemprop and role values, and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    hidden = (
        "hidden" in values
        or "style" in values
        and bool(_HIDDEN_STYLE.search(values["style"]))
    )
    return (
        " ".join([values[name] for name in _NAMING_ATTRIBUTES if name in values]),
        hidden,
    )
