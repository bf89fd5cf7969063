"""Extract the visible text of web pages, approximating browser layout.

Boilerplate is not removed: menus and footers are kept, and line deduplication can drop them
downstream. Rendering is a narrow transformation, so there is no shuffle.

Pages can nest deeper than Python's recursion limit, so the traversal is trampolined: the traversal
functions are generators that yield their recursive calls, and :func:`render` runs them on an explicit stack.
"""

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from listing_lake.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    COUNTED_TABLE_LEVELS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse,
)
from listing_lake.llm.rows import add_fields, load_corpus
from listing_lake.llm.words import text_udf

# Elements that a browser with scripting enabled does not render, and blocks that get a vertical margin.
UNRENDERED_TAGS = frozenset(
    "audio canvas datalist desc iframe noembed noframes noscript rp script style template title video".split()
)
MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr p pre table xmp".split())
)
INDENTS = {"blockquote": "  ", "dd": "  "}
CELL_GAP = 2
# Cell text wraps at CELL_WIDTH. Preformatted lines and single words wrap only at MAX_CELL_WIDTH.
CELL_WIDTH, MAX_CELL_WIDTH = 60, 500
# Cap the indentation of nested items, or whitespace would grow quadratically with page size.
MAX_INDENT = 200
# The largest colspan that HTML allows.
MAX_COLSPAN = 1000
_SPACES = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)

RenderSteps = Iterator["Walk"]
TableRow = list[tuple[list[str], int, int]]


def _wrap_line(line: str, width: int) -> list[str]:
    """Wrap a line at spaces, breaking a word only if it exceeds ``MAX_CELL_WIDTH``."""
    if _display_width(line) <= width:
        return [line]
    lines, words, line_width = [], [], -1
    for word in re.findall(f"[^ ]{{1,{MAX_CELL_WIDTH}}}", line):
        if words and line_width + 1 + _display_width(word) > width:
            lines.append(" ".join(words))
            words, line_width = [], -1
        words.append(word)
        line_width += 1 + _display_width(word)
    return [*lines, " ".join(words)]


class _TextLayout:
    """Accumulate lines of text, collapsing whitespace and the margins of adjacent blocks."""

    def __init__(self, is_cell: bool = False):
        self.lines: list[str] = []
        self._is_cell = is_cell
        self._pieces: list[str] = []
        self._wrap_at = CELL_WIDTH
        self._margin = self._indent = 0
        # Pending (marker, preceding margin) pairs for open items that have not emitted a line yet.
        self._waiting: list[tuple[str, int]] = []

    def _emit(self, lines: list[str]) -> None:
        markers, margins = zip(*self._waiting, ("", self._margin), strict=True)
        self.lines += [""] * (margins[0] - 1 if self.lines else 0)
        marker, self._waiting, self._margin = "".join(markers), [], 0
        for line in lines:
            self.lines.append(
                line and " " * min(self._indent, MAX_INDENT) + marker + line
            )
            self._indent, marker = self._indent + len(marker), ""

    def open_item(self, marker: str) -> None:
        """Prefix the next line with the marker, and indent subsequent lines by its width."""
        self._waiting.append((marker, self._margin))

    def close_item(self, marker: str) -> None:
        """Close the item, discarding any pending margin from inside it."""
        self.set_off(1)
        if self._waiting:
            _, self._margin = self._waiting.pop()
        else:
            self._indent, self._margin = self._indent - len(marker), 0

    def write(self, text: str, is_preformatted: bool) -> None:
        self._wrap_at = MAX_CELL_WIDTH if is_preformatted else CELL_WIDTH
        if is_preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.end_line()
        else:
            text = _SPACES.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def end_line(self) -> None:
        line, self._pieces = "".join(self._pieces).replace("\xa0", " ").rstrip(" "), []
        if line:
            self._emit(_wrap_line(line, self._wrap_at) if self._is_cell else [line])
        else:
            self._margin = max(self._margin, 1) + 1

    def set_off(self, margin: int) -> None:
        """Start a new line, preceded by a blank line if ``margin`` is 2."""
        if self._pieces:
            self.end_line()
        self._margin = max(self._margin, margin)

    def add(self, lines: list[str]) -> None:
        self.set_off(1)
        if lines:
            self._emit(lines)


def _int_attribute(element: Element, name: str, default: int) -> int:
    value = element.attributes.get(name, "").strip()
    return int(value) if re.fullmatch("-?[0-9]{1,9}", value) else default


def _display_width(line: str) -> int:
    """Return the width in terminal columns: 2 for a wide East Asian character, 0 for a combining character."""
    if line.isascii():
        return len(line)
    return sum(
        0 if unicodedata.combining(c) else 1 + (unicodedata.east_asian_width(c) in "WF")
        for c in line
    )


def _compute_style(
    element: Element, parent_style: dict[str, str]
) -> dict[str, str] | None:
    """Merge the element's style with its parent's, or return None if its whole subtree is hidden."""
    tag, attributes = element.tag, element.attributes
    display = (
        "block"
        if tag in BLOCK_TAGS or tag in TABLE_PART_TAGS or tag in ("optgroup", "option")
        else "inline"
    )
    style = parent_style | {"display": "none" if "hidden" in attributes else display}
    if tag in ("pre", "textarea", "xmp"):
        style["white-space"] = "pre"
    if "style" in attributes:
        style |= dict(_DECLARATION.findall(attributes["style"].lower()))
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    return (
        None
        if tag in UNRENDERED_TAGS or is_closed_dialog or style["display"] == "none"
        else style
    )


def _visible_children(
    element: Element, style: dict[str, str]
) -> Iterator[tuple[Element | str, dict[str, str]]]:
    """Yield the visible children with their styles. A collapsed ``<details>`` shows only its ``<summary>``."""
    is_collapsed = element.tag == "details" and "open" not in element.attributes
    for child in element.children:
        if isinstance(child, str):
            if not is_collapsed and style.get("visibility") not in (
                "hidden",
                "collapse",
            ):
                yield child, style
        elif (not is_collapsed or child.tag == "summary") and (
            child_style := _compute_style(child, style)
        ):
            yield child, child_style


def _render_children(
    layout: _TextLayout, element: Element, style: dict[str, str]
) -> RenderSteps:
    ordinal = _int_attribute(element, "start", 1) if element.tag == "ol" else 0
    for child, child_style in _visible_children(element, style):
        marker = "- "
        if element.tag == "ol" and isinstance(child, Element) and child.tag == "li":
            ordinal = _int_attribute(child, "value", ordinal) + 1
            marker = f"{ordinal - 1}. "
        yield _render_node(
            layout, child, child_style, marker, is_in_item=element.tag == "li"
        )


def _render_node(
    layout: _TextLayout,
    node: Element | str,
    style: dict[str, str],
    marker: str = "- ",
    is_in_item: bool = False,
) -> RenderSteps:
    if isinstance(node, str):
        layout.write(node, style.get("white-space", "").startswith("pre"))
    elif node.tag == "br":
        layout.end_line()
    elif node.tag != "table" and style["display"].startswith(("inline", "contents")):
        yield _render_children(layout, node, style)
    else:
        margin = (
            2
            if node.tag in MARGIN_TAGS and not (is_in_item and node.tag in LIST_TAGS)
            else 1
        )
        layout.set_off(margin)
        # A table with several levels of nested tables is a layout table, so its cells render as blocks.
        if node.tag == "table" and node.inner_tables < COUNTED_TABLE_LEVELS:
            yield _collect_table_rows(rows := [], layout, node, style)
            layout.add(_align_columns(rows))
        elif node.tag == "li" or node.tag in INDENTS:
            layout.open_item(marker := INDENTS.get(node.tag, marker))
            yield _render_children(layout, node, style)
            layout.close_item(marker)
        else:
            yield _render_children(layout, node, style)
        layout.set_off(margin)


def _collect_table_rows(
    rows: list[TableRow], layout: _TextLayout, element: Element, style: dict[str, str]
) -> RenderSteps:
    """Append rows of cells and their spans to ``rows``. Captions and other non-cell content render above the table."""
    cells = []
    for child, child_style in _visible_children(element, style):
        tag = None if isinstance(child, str) else child.tag
        if tag in CELL_TAGS:
            yield _render_children(
                cell_layout := _TextLayout(is_cell=True), child, child_style
            )
            cell_layout.set_off(1)
            colspan = min(max(_int_attribute(child, "colspan", 1), 1), MAX_COLSPAN)
            cells.append(
                (cell_layout.lines, colspan, _int_attribute(child, "rowspan", 1))
            )
        elif tag in ROW_GROUP_TAGS or tag in ("tr", "form"):
            yield _collect_table_rows(rows, layout, child, child_style)
        else:
            yield _render_node(layout, child, child_style)
    if cells or element.tag == "tr":
        rows.append(cells)


def _align_columns(rows: list[TableRow]) -> list[str]:
    """Format table rows as lines of text with left-aligned columns."""
    positioned_rows = []
    span_ends = {}
    widths_by_end_column = {}
    for row_index, row in enumerate(rows):
        column, cells = 0, []
        for lines, colspan, rowspan in row:
            while span_ends.get(column, (0, 0))[0] > row_index:
                column = span_ends[column][1]
            cells.append((column, lines))
            span_ends[column] = row_index + rowspan, column + colspan
            width = max(map(_display_width, lines), default=0)
            widths_by_end_column.setdefault(column + colspan, []).append(
                (column, width and width + CELL_GAP)
            )
            column += colspan
        positioned_rows.append(cells)

    offsets, offset = {}, 0
    for column in sorted({0, *widths_by_end_column}):
        offset = offsets[column] = max(
            [
                offset,
                *(
                    offsets[start] + width
                    for start, width in widths_by_end_column.get(column, ())
                ),
            ]
        )

    table_lines = []
    for cells in positioned_rows:
        line_parts = [
            [] for _ in range(max((len(lines) for _, lines in cells), default=0))
        ]
        line_widths = [0] * len(line_parts)
        for column, lines in cells:
            for index, line in enumerate(lines):
                if line:
                    padding = max(
                        offsets[column] - line_widths[index],
                        CELL_GAP if line_widths[index] else 0,
                    )
                    line_parts[index] += " " * padding, line
                    line_widths[index] += padding + _display_width(line)
        table_lines += map("".join, line_parts)
    return table_lines


def render(html: str) -> str:
    """Return the visible text of an HTML page."""
    layout = _TextLayout()
    stack = [_render_children(layout, Element("", children=[parse(html)]), {})]
    while stack:
        if child_steps := next(stack[-1], None):
            stack.append(child_steps)
        else:
            stack.pop()
    layout.set_off(1)
    return "\n".join(layout.lines)


def _render_batch(pages: pa.Array) -> pa.Array:
    raw_pages = pages.cast(pa.large_binary()).to_pylist()
    texts = [
        None if html is None else render(html.decode(errors="replace"))
        for html in raw_pages
    ]
    return pa.StructArray.from_arrays([pa.array(texts, pa.string())], ["text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the visible text of the ``html`` column.

    Paragraphs, headings, lists and tables are separated by a blank line, and other blocks start a
    new line. List items are prefixed with ``-`` or their number. Scripts, comments, the title, and
    elements hidden by their tag, ``hidden`` attribute or inline ``style`` are dropped; stylesheets are
    not evaluated. Malformed or truncated markup returns whatever text it contains, a page without text
    returns an empty string, and null returns null. There is no limit on page length or nesting depth.
    Rows are processed independently, so duplicate rows get identical results and empty input gives
    empty output.
    """
    return add_fields(pages, text_udf(_render_batch, "text string")("html"), "text")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text and its length in code points."""
    extracted_df = extract_text(load_corpus(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
