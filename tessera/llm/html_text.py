"""Visible text of HTML pages, laid out as a browser would show it.

A tree builder supplies the tags that authors leave out (an open paragraph
ends at the next block, a list item at the next item, a cell at the next
cell). Elements that a browser does not show are dropped with all they hold.
The rest is laid out: blocks on lines of their own, with blank lines around
paragraphs and headings, bullets and numbers before list items, indented
nested lists, and table cells in aligned columns.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z) | [!?][^>]*(?:>|\Z) | (/?)([a-zA-Z][^\s/>]*)((?:[^>"'=]|=\s*"[^"]*"|=\s*'[^']*'|["'=])*+)(?:>|\Z))""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_SPACES = re.compile(r"[ \t\n\r\f]+")
_INVISIBLE_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\b", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text, whatever it looks like.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
HIDDEN = frozenset("head title script style template noscript iframe noembed noframes datalist object audio video canvas".split())
#: Elements with blank lines around them, and others that start and end lines.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure fieldset hr".split())
BLOCK = SPACED | frozenset(
    "html body div section article aside header footer main nav address form li dt dd tr caption figcaption legend details summary menu center option".split()
)
#: An element that begins ends the open elements named here, up to one of the bounds.
_CELLS = frozenset(("td", "th"))
_ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "td": (_CELLS, frozenset(["table", "tr"])),
    "th": (_CELLS, frozenset(["table", "tr"])),
    "tr": (frozenset(["tr", "caption", "colgroup"]), frozenset(["table"])),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
}
_ENDS |= {t: (frozenset("thead tbody tfoot caption colgroup".split()), frozenset(["table"])) for t in ("thead", "tbody", "tfoot")}
_SCOPE = frozenset("table td th caption button object template html".split())
_IN_HEAD = frozenset("head meta link title style script base noscript template html".split())
#: Elements nested deeper become siblings, as in browsers. What is hidden stays so at any depth.
MAX_DEPTH = 120
#: A table is not aligned if that takes more than this many times the length of its text.
MAX_PADDING = 8


class Element:
    __slots__ = ("attributes", "children", "deeper", "tag")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []
        self.deeper: list[str] = []  # tags of open elements that are nested too deeply to hold anything

    def attribute(self, name: str) -> str | None:
        if name not in self.attributes.lower():
            return None
        for key, *values in _ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return html.unescape("".join(values))
        return None

    def hidden(self) -> bool:
        if self.tag in HIDDEN:
            return True
        return bool(self.attributes) and (self.attribute("hidden") is not None or bool(_INVISIBLE_STYLE.search(self.attribute("style") or "")))


def parse(page: str) -> Element:
    """The tree of a page; every text is kept somewhere in it."""
    root = Element("html")
    stack = [root]

    def close(tags: frozenset, bounds: frozenset) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in bounds:
                return

    def add_text(text: str) -> None:
        if text:
            if stack[-1].tag == "head" and not text.isspace():
                stack.pop()
            stack[-1].children.append(html.unescape(text) if "&" in text else text)

    at = 0
    while found := _MARKUP.search(page, at):
        add_text(page[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if tag == "br":
                stack[-1].children.append(Element("br"))
            elif tag in (deeper := stack[-1].deeper):
                del deeper[len(deeper) - 1 - deeper[::-1].index(tag) :]
            elif tag not in ("html", "body"):
                close(frozenset([tag]), frozenset() if tag in _SCOPE else _SCOPE)
            continue
        if tag in ("html", "body"):
            close(frozenset(["head"]), frozenset())
            if tag == "body" and attributes and Element("body", attributes).hidden():
                root.attributes = attributes
            continue
        if stack[-1].tag == "head" and tag not in _IN_HEAD:
            stack.pop()
        if tag in BLOCK:
            close(frozenset(["p"]), _SCOPE)
        if tag in _ENDS:
            close(*_ENDS[tag])
            if tag in ("thead", "tbody", "tfoot"):
                close(frozenset(["thead", "tbody", "tfoot"]), frozenset(["table"]))
            if tag in _CELLS and stack[-1].tag in ("table", "thead", "tbody", "tfoot"):
                row = Element("tr")
                stack[-1].children.append(row)
                stack.append(row)
        element = Element(tag, attributes)
        stack[-1].children.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>]|\Z)[^>]*>?", re.I).search(page, at)
            content = page[at : end.start() if end else len(page)]
            if tag not in HIDDEN:
                element.children.append(html.unescape(content) if tag == "textarea" else content)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            if len(stack) < MAX_DEPTH or element.hidden():
                stack.append(element)
            else:
                stack[-1].deeper.append(tag)
    add_text(page[at:])
    return root


class Layout:
    """Lines of text, with spaces and blank lines merged."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = False

    def text(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1][-1] == " "):
            text = text[1:]
        if text:
            self.line.append(text)

    def end_line(self, always: bool = False) -> None:
        line, self.line = "".join(self.line).rstrip(" "), []
        if line or always:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if self.blank and self.lines and lines:
            self.lines.append("")
        self.lines += lines
        self.blank = False

    def edge(self, spaced: bool) -> None:
        """Start or end of a block."""
        self.end_line()
        self.blank |= spaced

    def flow(self, children: list, depth: int = 0) -> Layout:
        for child in children:
            if isinstance(child, str):
                self.text(child)
            elif not child.hidden():
                self.element(child, depth)
        return self

    def element(self, e: Element, depth: int) -> None:
        if e.tag == "br":
            self.end_line(always=True)
            return
        if e.tag not in BLOCK:
            self.flow(e.children, depth)
            return
        spaced = e.tag in SPACED and not (depth and e.tag in ("ul", "ol"))
        self.edge(spaced)
        if e.tag == "pre":
            self.add(preformatted(e).strip("\n").split("\n"))
        elif e.tag in ("ul", "ol", "menu"):
            self.items(e, depth)
        elif e.tag == "table":
            self.table(e)
        elif e.tag in ("dd", "blockquote"):
            self.add(["  " + line if line else "" for line in laid_out(e.children)])
        else:
            self.flow(e.children, depth)
        self.edge(spaced)

    def items(self, e: Element, depth: int) -> None:
        number = _whole_number(e.attribute("start"), 1)
        for child in e.children:
            if isinstance(child, str) or child.tag != "li":
                self.flow([child], depth + 1)
                continue
            if child.hidden():
                continue
            self.end_line()
            number = _whole_number(child.attribute("value"), number)
            mark = f"{number}. " if e.tag == "ol" else "- "
            number += 1
            lines = laid_out(child.children, depth + 1)
            self.add([(mark if i == 0 else " " * len(mark)) + line if line else "" for i, line in enumerate(lines)])

    def table(self, e: Element) -> None:
        rows: list[list[list[str]]] = []
        blank: list[str] = []

        def collect(parent: Element) -> None:
            taken: dict[int, float] = {}  # columns to the row where the cell from above that spans it ends
            for child in parent.children:
                if isinstance(child, str):
                    self.text(child)
                elif child.hidden():
                    continue
                elif child.tag in ("thead", "tbody", "tfoot"):
                    collect(child)
                elif child.tag == "tr":
                    cells: list[list[str]] = []
                    for cell in child.children:
                        if isinstance(cell, str):
                            self.text(cell)
                        elif cell.tag not in _CELLS:
                            self.flow([cell])
                        elif not cell.hidden():
                            while taken.get(len(cells), 0) > len(rows):
                                cells.append(blank)
                            width = max(1, min(_whole_number(cell.attribute("colspan"), 1), 1000))
                            height = _whole_number(cell.attribute("rowspan"), 1) or math.inf  # 0: to the end of the section
                            if height > 1:
                                taken |= {c: len(rows) + height for c in range(len(cells), len(cells) + width)}
                            cells += [laid_out(cell.children)] + [blank] * (width - 1)
                    rows.append(cells)
                else:
                    self.flow([child])

        collect(e)  # text outside cells is shown before the table
        self.end_line()
        columns = max(map(len, rows), default=0)
        widths = [max((len(line) for row in rows if c < len(row) for line in row[c]), default=0) for c in range(columns)]
        heights = [max(map(len, row), default=0) for row in rows]
        padded = sum(height * sum(w + 2 for w in widths[: len(row)]) for row, height in zip(rows, heights))
        length = sum(len(line) + 2 for row in rows for cell in row for line in cell)
        aligned = padded <= MAX_PADDING * length + 1000
        for row, height in zip(rows, heights):
            for i in range(height):
                line = [cell[i] if i < len(cell) else "" for cell in row]
                self.add(["  ".join(map(str.ljust, line, widths) if aligned else filter(None, line)).rstrip(" ")])


def _whole_number(text: str | None, otherwise: int) -> int:
    return int(text) if text and re.fullmatch(r"\s*-?[0-9]{1,9}\s*", text) else otherwise


def preformatted(e: Element) -> str:
    """Text of an element with its white space as it is."""
    return "".join(
        c if isinstance(c, str) else "\n" if c.tag == "br" else "" if c.hidden() else preformatted(c) for c in e.children
    ).replace("\r\n", "\n")


def laid_out(children: list, depth: int = 0) -> list[str]:
    layout = Layout().flow(children, depth)
    layout.end_line()
    return layout.lines


def visible_text(page: str | None) -> str | None:
    """The text that a page shows; null for a null page, empty if it shows none."""
    if page is None:
        return None
    root = parse(page)
    return "" if root.hidden() else "\n".join(laid_out(root.children)).replace("\xa0", " ").strip("\n")


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Columns id and ``text_col``, one row per row of ``pages``; other columns are not read."""

    def extract(batches):
        for batch in batches:
            texts = pa.array([visible_text(p) for p in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=[id_col, text_col])

    schema = pages.select(id_col, F.lit(None).cast("string").alias(text_col)).schema
    return pages.select(id_col, html_col).mapInArrow(extract, schema)
