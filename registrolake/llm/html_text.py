"""Text of web pages as a browser lays it out.

A page is read tag by tag into a stack of open block elements. Missing end tags are implied as
HTML has them, and an element that closes renders into its parent: inline text runs on,
blocks start lines of their own, list items get marks and indents, and table cells are
padded so that columns line up, over several lines and columns where need be. What a browser
hides stays out. Time and length of the text grow with the page: below ``MAX_DEPTH`` lists, quotes
and cells inside each other, text is neither indented nor aligned any further.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrolake.sources.tables import read_table

# Elements with a blank line around them, and those that only start a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre",
          "blockquote", "figure"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "dd", "details", "dialog", "div", "dt",
                   "fieldset", "figcaption", "footer", "form", "header", "html", "legend", "li",
                   "main", "nav", "section", "summary", "tr", "caption", "thead", "tbody", "tfoot"}
HIDDEN = {"head", "script", "style", "template", "noscript", "title", "datalist", "iframe",
          "object", "audio", "video", "canvas", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
# What may stand in a head; anything else ends it, as both of its tags may be left out.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style",
           "template", "title"}
# Parts of a table and the elements that they stand in.
_GROUPS = {"thead", "tbody", "tfoot"}
PLACES = {"td": _GROUPS | {"table", "tr"}, "th": _GROUPS | {"table", "tr"},
          "tr": _GROUPS | {"table"}, **{tag: {"table"} for tag in _GROUPS}}
# A start tag ends open elements of the first set, looking no further than the second.
_ROWS = {"tr", "td", "th"}
_TABLE = {"table"} | HIDDEN
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr"} | _TABLE), "th": ({"td", "th"}, {"tr"} | _TABLE),
    "tr": (_ROWS, _TABLE),
    **{tag: (_ROWS | _GROUPS | {"caption"}, _TABLE) for tag in _GROUPS},
    "body": ({"head"}, set()),
}
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Elements whose text is indented or aligned as a whole, and how deep that goes.
SHIFTED = {"li", "dd", "blockquote", "td", "th"}
MAX_DEPTH = 12
# Most columns and rows that a cell spans, as in browsers.
MAX_COLSPAN, MAX_ROWSPAN = 1000, 65534
# HTML white space; a no-break space is text.
_SPACES = re.compile(r"[ \t\n\f\r]+")


class _Block:
    """A piece of text on lines of its own, and whether a blank line stands on either side."""

    __slots__ = ("text", "before", "after")

    def __init__(self, text: str):
        self.text, self.before, self.after = text, False, False


class _Cell:
    """Text of a table cell and the columns and rows that it spans."""

    __slots__ = ("text", "columns", "rows")

    def __init__(self, text: str, columns: int = 1, rows: int = 1):
        self.text, self.columns, self.rows = text, columns, rows


class _Element:
    """An open element: its tag, what it has rendered so far, and its place in a list."""

    __slots__ = ("tag", "hidden", "blocks", "inline", "rows", "number", "depth", "spans")

    def __init__(self, tag: str, hidden: bool, number: int | None = None, depth: int = 0,
                 spans: tuple[int, int] = (1, 1)):
        self.tag, self.hidden, self.number, self.depth, self.spans = tag, hidden, number, depth, spans
        self.blocks: deque[_Block] = deque()
        self.inline: list[str] = []
        self.rows: list[list[_Cell]] = []          # in tables and their rows

    def end_line(self, raw: bool = False) -> None:
        """Turn the inline text so far into a block."""
        text = "".join(self.inline)
        self.inline.clear()
        text = text.strip("\n") if raw else "\n".join(
            _SPACES.sub(" ", line).strip(" ") for line in text.split("\v")).strip("\n")
        if text:
            self.blocks.append(_Block(text))

    def finish(self) -> None:
        """End the last line and lay out the rows. Rows come last: text of a table outside its
        cells stands above them."""
        self.end_line(self.tag == "pre")
        if any(cell.text for row in self.rows for cell in row):
            self.blocks.append(_Block(align_rows(self.rows)))

    def take(self, blocks: deque[_Block], spaced: bool) -> None:
        """Add the blocks of an element inside this one. Only the shorter side is moved."""
        if not blocks:
            return
        blocks[0].before = blocks[-1].after = spaced
        if len(blocks) > len(self.blocks):
            blocks.extendleft(reversed(self.blocks))
            self.blocks = blocks
        else:
            self.blocks.extend(blocks)

    def text(self) -> str:
        """All blocks, one per line, with one blank line where a neighbour asks for it."""
        self.finish()
        parts: list[str] = []
        last = None
        for block in self.blocks:
            if last is not None:
                parts.append("\n\n" if block.before or last.after else "\n")
            parts.append(block.text)
            last = block
        return "".join(parts)


def align_rows(rows: list[list[_Cell]]) -> str:
    """Rows of cells as lines, in which the cells of a column start at the same character.

    A cell of several lines makes its row as high. Cells that span columns or rows keep the
    place of the cells after and below them.
    """
    widths: Counter[int] = Counter()
    taken: dict[int, int] = {}      # rows that a cell above still covers, by column
    placed: list[list[tuple[int, list[str]]]] = []
    wide: list[tuple[int, int, int]] = []
    for row in rows:
        column, line = 0, []
        covered, taken = taken, {c: n - 1 for c, n in taken.items() if n > 1}
        for cell in row:
            while column in covered:
                column += 1
            lines = cell.text.split("\n")
            width = max(map(len, lines))
            if cell.columns == 1:
                widths[column] = max(widths[column], width)
            elif width:
                wide.append((column, cell.columns, width))
            if cell.text:
                line.append((column, lines))
            if cell.rows > 1:
                taken.update(dict.fromkeys(range(column, column + cell.columns), cell.rows - 1))
            column += cell.columns
        placed.append(line)
    begins = {column for line in placed for column, _ in line}
    for column, span, width in wide:
        # A wide cell may run over its columns; what is missing goes to the last one in use.
        inside = [c for c in begins if column <= c < column + span]
        missing = width - sum(widths[c] + 2 for c in inside) + 2
        if missing > 0:
            widths[max(inside)] += missing
    starts, at = {}, 0
    for column in sorted(begins):
        starts[column] = at
        at += widths[column] + 2
    out = []
    for line in placed:
        for number in range(max((len(lines) for _, lines in line), default=0)):
            text = ""
            for column, lines in line:
                if number < len(lines) and lines[number]:
                    text = text.ljust(starts[column]) + lines[number]
            out.append(text.rstrip(" "))
    return "\n".join(out)


def _span(value: str | None, most: int) -> int:
    """Value of a span attribute; anything but a number from 1 counts as 1."""
    digits = re.match(r"\s*\+?(\d{1,9})", value or "", re.ASCII)
    return min(max(int(digits[1]), 1), most) if digits else 1


class _Page(HTMLParser):
    """Builds the stack of open elements and renders each one as it closes."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", False)]
        self.counts: Counter[str] = Counter()      # open elements by tag

    def push(self, element: _Element) -> None:
        element.depth = self.open[-1].depth + (element.tag in SHIFTED)
        self.open.append(element)
        self.counts[element.tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash at its end does not close an element.
        self.handle_starttag(tag, attrs)
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ends, within = IMPLIED_END.get(tag, ({"p"}, {"td", "th", "li"}) if tag in BLOCKS else ((), ()))
        while self.close_open(ends, within):
            pass
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.render()
        if tag in PLACES:
            self.find_place(tag)
        top = self.open[-1]
        if tag in VOID:
            if tag == "br":
                top.inline.append("\n" if top.tag == "pre" else "\v")
            elif tag == "hr":
                top.end_line()
            return
        values = dict(attrs)
        hidden = top.hidden or tag in HIDDEN or "hidden" in values \
            or bool(_INVISIBLE_STYLE.search(values.get("style") or ""))
        if not hidden and tag not in BLOCKS and tag not in ("td", "th"):
            return      # inline elements leave their text to the block around them
        number = 1 if tag == "ol" else None
        if tag == "li" and top.number is not None:
            number, top.number = top.number, top.number + 1
        spans = (_span(values.get("colspan"), MAX_COLSPAN), _span(values.get("rowspan"), MAX_ROWSPAN)) \
            if tag in ("td", "th") else (1, 1)
        self.push(_Element(tag, hidden, number, spans=spans))

    def handle_endtag(self, tag: str) -> None:
        self.close_open({tag}, {"table"})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\f\r"):
            self.render()
        if not self.open[-1].hidden:
            self.open[-1].inline.append(data)

    def find_place(self, tag: str) -> None:
        """In a table, end what is open between a part of it and the place of that part, such
        as a form around rows, and start the row of a cell that has none."""
        if not self.counts["table"] \
                or next((e.tag for e in reversed(self.open) if e.tag in _TABLE), None) != "table":
            return
        while self.open[-1].tag not in PLACES[tag]:
            self.render()
        if tag in ("td", "th") and self.open[-1].tag != "tr":
            self.push(_Element("tr", self.open[-1].hidden))

    def close_open(self, tags, within) -> bool:
        """Close the nearest open element of ``tags``, and all inside it, unless one of
        ``within`` is nearer. Whether there was one."""
        if not any(self.counts[tag] for tag in tags):
            return False
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                while len(self.open) > depth:
                    self.render()
                return True
            if self.open[depth].tag in within:
                return False
        return False

    def render(self) -> None:
        """Close the innermost element and hand its text to its parent."""
        done = self.open.pop()
        self.counts[done.tag] -= 1
        parent, tag = self.open[-1], done.tag
        if done.hidden:
            return
        shallow = done.depth <= MAX_DEPTH
        if parent.tag in PLACES.get(tag, ()) and (shallow or tag not in SHIFTED):
            if tag in ("td", "th"):
                if not parent.rows:
                    parent.rows.append([])
                parent.rows[0].append(_Cell(done.text(), *done.spans))
                return
            done.end_line()
            parent.end_line()
            parent.blocks += done.blocks
            parent.rows += done.rows
            return
        if tag in SHIFTED and shallow:
            text = done.text()
            mark = "" if tag in ("td", "th") else "  "
            if tag == "li":
                mark = "- " if done.number is None else f"{done.number}. "
            first = mark if tag == "li" else " " * len(mark)
            text = first + text.replace("\n", "\n" + " " * len(mark))
            done.blocks = deque([_Block(text)] if text.strip() else [])
        else:
            done.finish()
            if tag == "li" and done.blocks:
                mark = "- " if done.number is None else f"{done.number}. "
                done.blocks[0].text = mark + done.blocks[0].text
        parent.end_line()
        nested = tag in ("ul", "ol") and parent.tag == "li"
        parent.take(done.blocks, tag in SPACED and not nested)


def render_page(html: str | None) -> str:
    """All visible text of a page. A null or empty page gives an empty text; unclosed and
    stray tags are read as a browser would; text without tags is one paragraph."""
    page = _Page()
    page.feed(html or "")
    page.close()
    while len(page.open) > 1:
        page.render()
    return page.open[0].text()


def visible_text(html: Column) -> Column:
    """The visible text of a column of pages."""
    @F.pandas_udf("string")
    def render(pages: pd.Series) -> pd.Series:
        return pages.map(render_page)

    return render(html)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page, with its address and number of lines."""
    return (read_table(spark, data_dir, "pages")
            .select("page_id", "url", visible_text(F.col("html")).alias("text"))
            .withColumn("n_lines", F.when(F.col("text") == "", 0).otherwise(
                F.size(F.split("text", "\n"))).cast("long")))
