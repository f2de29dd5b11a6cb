"""Parse HTML into a tree, inferring end tags per the standard. Malformed input never raises."""

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from html import unescape

# Element categories defined by the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split()
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_SCOPE = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_LIST_SCOPE = _SCOPE | LIST_TAGS
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS
_TABLE_SCOPE = frozenset({"table", "template"})

# Maps a start tag to the open elements it implicitly closes and the scope that bounds the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    "option": ({"option"}, _SCOPE | {"select"}),
    "a": ({"a"}, _INLINE_SCOPE),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _INLINE_SCOPE)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPE)),
    "tr": (CELL_TAGS | {"caption", "tr"}, _TABLE_SCOPE),
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, (_TABLE_PART_TAGS, _TABLE_SCOPE)),
}
_IGNORED_TAGS = frozenset({"body", "colgroup", "head", "html"})
_MAX_DEPTH = 128
_PRESERVED_DEPTH = 32

# Matches a tag, comment or declaration. Each may run to end of input, which keeps the scan linear.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !-- (?: -?> | .*?(?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""(?a)([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}+;?")


@dataclass(slots=True)
class Element:
    """An HTML element with its text nodes and child elements in document order."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    depth: int = 0

    def find_all(self, tag: str, outside: Container[str]) -> Iterator["Element"]:
        """Yield ``tag`` descendants in document order, skipping subtrees of ``outside`` tags."""
        for child in self.children:
            if isinstance(child, str) or child.tag in outside:
                continue
            if child.tag == tag:
                yield child
            yield from child.find_all(tag, outside)


def parse_html(html: str) -> Element:
    """Parse a document and return its root. Tree depth is bounded regardless of unclosed tags."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(_decode_entities(html[pos : markup.start()]))
        (is_end_tag, name, attr_text), pos = markup.groups(), markup.end()
        if name is None or (tag := name.lower()) in _IGNORED_TAGS:
            continue
        if is_end_tag:
            builder.end(tag)
            continue
        builder.start(tag, _parse_attributes(attr_text) if attr_text else {})
        if tag in ("listing", "pre", "textarea") and html.startswith("\n", pos):
            pos += 1
        if attr_text.endswith("/") and builder.is_in_foreign_content():
            builder.end(tag)
        elif tag in _RAW_END:
            raw = html[pos : _RAW_END[tag].search(html, pos).start()]
            builder.add_text(
                _decode_entities(raw) if tag in ("textarea", "title") else raw
            )
            pos += len(raw)
    builder.add_text(_decode_entities(html[pos:]))
    return builder.root


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text


def _parse_attributes(attr_text: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(attr_text))
    return {name.lower(): _decode_entities("".join(value)) for name, *value in matches}


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("body")
        self._stack = [self.root]
        self._open: Counter[str] = Counter()

    def is_in_foreign_content(self) -> bool:
        return self._open["svg"] + self._open["math"] > 0

    def add_text(self, text: str) -> None:
        if text:
            self._stack[-1].children.append(text)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _TABLE_PART_TAGS and not self._open["table"]:
            return
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in _TABLE_PART_TAGS:
            while self._stack[-1].tag not in _TABLE_SCOPE | _TABLE_PART_TAGS:
                self._remove(-1)
        if tag in BLOCK_TAGS and self._open["p"]:
            self._close({"p"}, _SCOPE)
        if tag in CELL_TAGS and self._stack[-1].tag != "tr":
            self.start("tr", {})

        if self._stack[-1].depth >= _MAX_DEPTH:
            self._make_room()
        self._insert(tag, attributes)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, {})
        elif tag == "p":
            if not self._close({tag}, _SCOPE):
                self._stack[-1].children.append(Element(tag))
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close({tag}, _TABLE_SCOPE)
        elif tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE)
        elif tag in BLOCK_TAGS or tag in _SCOPE:
            self._close({tag}, _LIST_SCOPE if tag == "li" else _SCOPE)
        elif self._open[tag] and not self._close({tag}, _INLINE_SCOPE):
            # Close the inline element but leave its nested block elements open.
            if depth := self._depth_of({tag}, _SCOPE):
                self._remove(depth)

    def _insert(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._stack[-1]
        element = Element(tag, attributes, depth=parent.depth + 1)
        parent.children.append(element)
        if tag not in _VOID_TAGS:
            self._stack.append(element)
            self._open[tag] += 1

    def _make_room(self) -> None:
        """Close deeply nested elements and reopen distinct ones so hidden content stays hidden."""
        distinct_elements: dict[tuple, Element] = {}
        while (element := self._stack[-1]).depth > _PRESERVED_DEPTH:
            distinct_elements.setdefault(
                (element.tag, *element.attributes.items()), element
            )
            self._remove(-1)
        for element in reversed(list(distinct_elements.values())[:_PRESERVED_DEPTH]):
            self._insert(element.tag, element.attributes)

    def _depth_of(self, tags: Container[str], scope: Container[str]) -> int:
        for depth in range(len(self._stack) - 1, 0, -1):
            if (tag := self._stack[depth].tag) in tags:
                return depth
            if tag in scope:
                break
        return 0

    def _close(self, tags: Container[str], scope: Container[str]) -> bool:
        depth = self._depth_of(tags, scope)
        while 0 < depth < len(self._stack):
            self._remove(-1)
        return depth > 0

    def _remove(self, depth: int) -> None:
        self._open[self._stack.pop(depth).tag] -= 1
