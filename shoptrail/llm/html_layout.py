"""Render an HTML tree as lines of plain text, similar to a text-mode browser."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from shoptrail.llm.html_style import StyleSheet
from shoptrail.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
)

# Browser style sheet defaults: which tags are hidden, block-level, given margins or preformatted.
_UNRENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_BOX_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "tr"}
_MARGIN_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_INDENTS = {"blockquote": "  ", "dd": "  "}
_BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "flow-root", "grid", "list-item", "table-row"}
)

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
_COLUMN_GAP = 2
_MAX_ALIGNED_CELL_WIDTH = 80
_MAX_ALIGNED_ROW_WIDTH = 1000
_SPAN_ATTRIBUTES = ("rowspan", "colspan")
_MAX_SPAN = 100


@dataclass(frozen=True, slots=True)
class _Style:
    """Style properties inherited by an element's children."""

    sheet: StyleSheet
    is_visible: bool = True
    keeps_spaces: bool = False
    is_in_list: bool = False


def render_text(root: Element) -> str:
    """Render the visible text with blocks on separate lines, list markers and aligned table cells."""
    return "\n".join(_render_lines(root, _Style(StyleSheet(root))))


def _render_lines(element: Element, style: _Style) -> list[str]:
    layout = _FlowLayout()
    layout.add_children(element, style)
    layout.end_block()
    return layout.lines


def _compute_style(element: Element, parent_style: _Style) -> tuple[_Style, str | None]:
    """Return the computed style for an element's content and its ``display`` value, if set."""
    tag, attributes = element.tag, element.attributes
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    if tag in _UNRENDERED_TAGS or "hidden" in attributes or is_closed_dialog:
        return parent_style, "none"
    style = (
        replace(parent_style, keeps_spaces=True)
        if tag in _PREFORMATTED_TAGS
        else parent_style
    )
    if not (properties := style.sheet.declared_for(element)):
        return style, None
    if properties.get("visibility") in ("collapse", "hidden", "visible"):
        style = replace(style, is_visible=properties["visibility"] == "visible")
    if "white-space" in properties:
        style = replace(
            style, keeps_spaces=properties["white-space"].startswith(("pre", "break"))
        )
    return style, properties.get("display")


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


class _FlowLayout:
    """Lays out one box as lines. Adjacent margins collapse; leading and trailing ones are dropped."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._parts: list[str] = []
        self._blank_lines = 0
        self._next_number: int | None = None

    def add_children(self, parent: Element, style: _Style) -> None:
        for child in parent.children:
            if not isinstance(child, str):
                self._add_element(child, style)
            elif style.is_visible:
                self._add_text(child, style.keeps_spaces)

    def end_block(self, has_margin: bool = False) -> None:
        if self._parts:
            line, self._parts = "".join(self._parts).rstrip(), []
            self._add_lines([line] if line else [])
        self._blank_lines = max(self._blank_lines, has_margin)

    def _add_element(self, element: Element, parent_style: _Style) -> None:
        tag, (style, display) = element.tag, _compute_style(element, parent_style)
        if display == "none":
            return
        if tag == "br":
            self._break_line()
        elif display in _BLOCK_DISPLAYS or (tag in _BOX_TAGS and display != "inline"):
            self._add_block(element, style)
        else:
            self.add_children(element, style)
            if tag == "li":
                # Add a space in place of the margins that separate inline menu items in a browser.
                self._add_text(" ", keeps_spaces=False)

    def _add_block(self, element: Element, style: _Style) -> None:
        tag = element.tag
        has_margin = tag in _MARGIN_TAGS and not (tag in LIST_TAGS and style.is_in_list)
        self.end_block(has_margin)
        if tag == "table":
            self._add_table(element, style)
        elif tag in LIST_TAGS:
            outer_next_number = self._next_number
            self._next_number = (
                _parse_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            self.add_children(element, replace(style, is_in_list=True))
            self._next_number = outer_next_number
        elif tag == "li" or tag in _INDENTS:
            marker = _INDENTS.get(tag) or self._marker(element)
            self._add_indented(marker, _render_lines(element, style))
        else:
            self.add_children(element, style)
        self.end_block(has_margin)

    def _add_text(self, text: str, keeps_spaces: bool) -> None:
        if keeps_spaces:
            for line_index, line in enumerate(text.split("\n")):
                if line_index:
                    self._break_line()
                self._parts.extend([line] if line else [])
            return
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        if not self._parts or self._parts[-1].endswith(" "):
            text = text.removeprefix(" ")
        self._parts.extend([text] if text else [])

    def _break_line(self) -> None:
        self._blank_lines += not self._parts
        self.end_block()

    def _add_lines(self, lines: Sequence[str]) -> None:
        if lines:
            self.lines += [""] * (self._blank_lines if self.lines else 0)
            self.lines += lines
            self._blank_lines = 0

    def _marker(self, item: Element) -> str:
        if self._next_number is None:
            return "- "
        number = _parse_int_attribute(item, "value", self._next_number)
        self._next_number = number + 1
        return f"{number}. "

    def _add_indented(self, marker: str, lines: list[str]) -> None:
        if lines:
            indent = " " * len(marker)
            self._add_lines(
                [marker + lines[0], *(line and indent + line for line in lines[1:])]
            )

    def _add_table(self, table: Element, style: _Style) -> None:
        rows = [
            [
                (cell, _render_lines(cell, cell_style))
                for cell, cell_style in self._parts_of(row, CELL_TAGS, row_style)
            ]
            for row, row_style in self._parts_of(table, {"tr"}, style)
        ]
        self.end_block()
        self._add_lines(_render_table(rows))

    def _parts_of(
        self, parent: Element, tags: set[str], parent_style: _Style
    ) -> Iterator[tuple[Element, _Style]]:
        """Yield the displayed rows of a table or cells of a row. Render other content above the table."""
        for child in parent.children:
            if isinstance(child, str) or child.tag not in tags | ROW_GROUP_TAGS:
                self.add_children(Element("span", children=[child]), parent_style)
                continue
            style, display = _compute_style(child, parent_style)
            if display != "none" and child.tag in tags:
                yield child, style
            elif display != "none":
                yield from self._parts_of(child, tags, style)


def _render_table(rows: list[list[tuple[Element, list[str]]]]) -> list[str]:
    """Render a table as lines. An oversized cell shifts its neighbors rather than the whole column."""
    grid = list(_place_cells(rows))
    column_offsets = {0: 0}
    for end_column, start_column, lines in sorted(
        (cell for row in grid for cell in row), key=lambda c: c[:2]
    ):
        width = min(
            max(map(_display_width, lines), default=-_COLUMN_GAP),
            _MAX_ALIGNED_CELL_WIDTH,
        )
        end_offset = min(
            column_offsets[start_column] + width + _COLUMN_GAP, _MAX_ALIGNED_ROW_WIDTH
        )
        column_offsets[end_column] = max(column_offsets.get(end_column, 0), end_offset)

    table_lines = []
    for row in grid:
        height = max((len(lines) for _, _, lines in row), default=0)
        parts, widths = [[] for _ in range(height)], [0] * height
        for _, start_column, lines in row:
            for line_index, line in enumerate(lines):
                gap = max(
                    column_offsets[start_column] - widths[line_index],
                    _COLUMN_GAP if widths[line_index] else 0,
                )
                parts[line_index].append(" " * gap + line)
                widths[line_index] += gap + _display_width(line)
        table_lines += ("".join(line).rstrip() for line in parts)
    return table_lines


def _place_cells(rows: list[list[tuple[Element, list[str]]]]) -> Iterator[list[tuple]]:
    """Yield each row's cells as ``(end_column, start_column, lines)``, with an exclusive end."""
    spans: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for cell, lines in row:
            while column in spans and spans[column][0] > row_index:
                column = spans[column][1]
            rowspan, colspan = (
                min(max(_parse_int_attribute(cell, attr, 1), 1), _MAX_SPAN)
                for attr in _SPAN_ATTRIBUTES
            )
            spans[column] = (row_index + rowspan, column + colspan)
            cells.append((column + colspan, column, lines))
            column += colspan
        yield cells


def _display_width(line: str) -> int:
    if line.isascii():
        return len(line)
    base_chars = (
        character for character in line if not unicodedata.combining(character)
    )
    return sum(
        2 if unicodedata.east_asian_width(c) in ("F", "W") else 1 for c in base_chars
    )
