"""Visible text of web pages, laid out as a browser would.

A tree builder adds the end tags that pages leave out, such as those of paragraphs, list
items and table cells. Rendering then leaves out what is not shown: scripts, styles, the
head, and what attributes or the page's own simple style rules hide on an ordinary screen.
Blocks stand on lines of their own, paragraphs and headings between blank lines, list
items behind their marker, and the cells of a table below each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _set(names: str) -> frozenset[str]:
    return frozenset(names.split())


VOID = _set("area base br col embed hr img input link meta param source track wbr")
IN_HEAD = _set("base link meta title script style template noscript")
UNSEEN = _set("head script style template noscript title iframe object canvas audio video datalist")
SPACED = _set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset")
BLOCKS = SPACED | _set("html body address article aside details summary dialog dd div dt figcaption footer form header hgroup legend li main nav section tr td th caption thead tbody tfoot hr center menu")
TABLE_PARTS = _set("table caption thead tbody tfoot tr td th")
#: In characters: the width up to which columns are lined up, and where the last one begins.
MOST_WIDTH, MOST_INDENT = 60, 120
#: Columns and rows that one cell may span, and columns that are kept free for such cells.
MOST_ACROSS, MOST_DOWN, MOST_COLUMNS = 1000, 65534, 1000
#: Elements that a start tag closes if they are open, up to the nearest of the second set.
CLOSES = {
    "li": (_set("li"), _set("ul ol menu")),
    "dt": (_set("dt dd"), _set("dl")),
    "dd": (_set("dt dd"), _set("dl")),
    "td": (_set("td th"), _set("tr table")),
    "th": (_set("td th"), _set("tr table")),
    "tr": (_set("tr td th caption"), _set("table")),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_set("thead tbody tfoot tr td th caption"), _set("table"))),
    "option": (_set("option"), _set("select datalist")),
    "optgroup": (_set("option optgroup"), _set("select datalist")),
    "body": (_set("head"), _set("html")),
}
_SHOWS = re.compile(r"(?:^|[;\s])(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?", re.I)
_NO_STYLE = re.compile(r"""(?s)/\*.*?\*/|"[^"\n]*"|'[^'\n]*'""")
_BRACE = re.compile(r"([^{}]*)([{}])")
_SIMPLE = re.compile(r"^([a-z][a-z0-9]*)?([.#][\w-]+)?$", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
#: An ordinary screen, in pixels, and what else media queries may ask of it.
SCREEN = {"width": 1280, "height": 800}
_ORDINARY = {"all": True, "screen": True, "print": False, "speech": False, "(orientation:landscape)": True, "(orientation:portrait)": False, "(hover:hover)": True, "(hover:none)": False, "(pointer:fine)": True, "(pointer:coarse)": False}
_LENGTH = re.compile(r"\((?:(min|max)-)?(?:device-)?(width|height)(:|[<>]=?)([\d.]+)(px|r?em)\)")


def _fits(condition: str) -> bool | None:
    """Whether an ordinary screen meets one condition of a media query; None if unknown."""
    condition = re.sub(r"\s", "", condition)
    if not (m := _LENGTH.fullmatch(condition)) or m[4].count(".") > 1 or m[4] == ".":
        return _ORDINARY.get(condition)
    own, asked = SCREEN[m[2]], float(m[4]) * (1 if m[5] == "px" else 16)
    if m[1] == "min" or m[3][0] == ">":
        return own > asked or (own == asked and m[3] != ">")
    if m[1] == "max" or m[3][0] == "<":
        return own < asked or (own == asked and m[3] != "<")
    return own == asked


def on_screen(media: str) -> bool:
    """Whether styles for these media apply to an ordinary screen. Those with unknown
    conditions don't, so they hide no text."""
    for query in media.lower().split(","):
        no, rest = re.fullmatch(r"(?s)\s*(?:(not)\b|only\b)?(.*)", query).groups()
        met = [_fits(c) for c in re.split(r"\band\b", rest)] if rest.strip() else [True]
        if (False in met) if no else all(met):
            return True
    return False


def style_rules(css: str) -> Iterator[tuple[str, str]]:
    """Selectors and declarations of the rules that apply to an ordinary screen."""
    blocks: list[tuple[str, bool]] = []  # what stands before each open brace, and if it applies
    for text, brace in _BRACE.findall(_NO_STYLE.sub("", css)):
        if brace == "{":
            head = text.rsplit(";", 1)[-1].strip()
            applies = not blocks or (blocks[-1][1] and blocks[-1][0].startswith("@"))
            if head[:6].lower() == "@media":
                applies = applies and on_screen(head[6:])
            blocks.append((head, applies))
        elif blocks:
            head, applies = blocks.pop()
            if applies and not head.startswith("@"):
                yield head, text


#: A table cell: its text, and how many columns and rows it spans.
Cell = tuple[str, int, int]
#: By selector (element, class or id), each property's rank and value.
Styles = dict[tuple, dict[str, tuple]]


def _declared(rules: str, weight: tuple, order: int) -> dict[str, tuple]:
    """Display and visibility as declared, each with what decides between declarations:
    importance, the selector's weight, then order."""
    found = {}
    for i, (name, value, important) in enumerate(_SHOWS.findall(rules)):
        found[name.lower()] = max(found.get(name.lower(), ()), (bool(important), *weight, order, i, value.lower()))
    return found


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Node | str] = []


class TreeBuilder(HTMLParser):
    """Builds the tree of a page and collects the selectors that its styles hide."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        self.styles: Styles = {}
        self.rules = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and any(n.tag == tag for n in self.open):
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(_set("head"), _set("html"))
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag in BLOCKS:
            self._close(_set("p"), _set("td th li table div article section body"))
        node = Node(tag, {name: value or "" for name, value in attrs})
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag):
        # What stands in a cell can't end anything outside of it.
        self._close({tag}, _set("table") if tag in TABLE_PARTS else _set("table caption td th"))

    def handle_data(self, data):
        if self.open[-1].tag == "style" and on_screen(self.open[-1].attributes.get("media", "")):
            for selectors, rules in style_rules(data):
                if _SHOWS.search(rules):
                    self.rules += 1
                    for m in filter(None, (_SIMPLE.match(s.strip()) for s in selectors.split(",") if s.strip())):
                        self._restyle(m[1] and m[1].lower(), m[2], rules)
        elif self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._close(_set("head"), _set("html"))
        self.open[-1].children.append(data)

    def _restyle(self, tag: str | None, name: str | None, rules: str) -> None:
        weight = (0, bool(name and name[0] == "#"), (name is not None) + (tag is not None) / 2)
        known = self.styles.setdefault((tag, name), {})
        for prop, declared in _declared(rules, weight, self.rules).items():
            known[prop] = max(known.get(prop, ()), declared)

    def _close(self, tags, limits):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                if tags <= {"p", "head"} or len(tags) == 1:
                    return
            elif self.open[depth].tag in limits:
                return


class Flow:
    """Lines of text; white space collapses, and blocks ask for breaks between them."""

    def __init__(self, tag: str = "", marker: str = ""):
        self.tag, self.marker = tag, marker
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.blank, self.space = False, True
        self.rows: list[list[Cell]] = []  # of a table
        self.items = 0  # of a list

    def add(self, text: str, exact: bool) -> None:
        if exact:
            first, *more = text.split("\n")
            self.parts.append(first)
            for line in more:
                self._end_line(keep=True)
                self.parts.append(line)
            self.space = False
            return
        text = _SPACE.sub(" ", text)
        if self.space:
            text = text.removeprefix(" ")
        if text:
            self.parts.append(text)
            self.space = text[-1] == " "

    def _end_line(self, keep: bool = False) -> None:
        line = "".join(self.parts).rstrip()
        if line or keep:
            if self.blank and self.lines:
                self.lines.append("")
            self.lines.append(line)
            self.blank = False
        self.parts, self.space = [], True

    def end_block(self, spaced: bool) -> None:
        self._end_line()
        self.blank = self.blank or spaced

    def put(self, lines: list[str]) -> None:
        self._end_line()
        if lines:
            if self.blank and self.lines:
                self.lines.append("")
            self.lines.extend(lines)
            self.blank = False


def _shown(node: Node, styles: Styles, visible: bool) -> tuple[bool, bool]:
    """Whether the element takes part in the layout, and whether its own text is visible;
    visibility passes on to what is inside, which may set it again."""
    own = node.attributes
    names = [None, *(f".{c}" for c in own.get("class", "").split()), f"#{own.get('id', '')}"]
    found = [styles[tag, name] for tag in (None, node.tag) for name in names if (tag or name) and (tag, name) in styles] if styles else []
    if style := own.get("style"):
        found.append(_declared(style, (1, 0, 0), 0))
    display, visibility = (max((d[p] for d in found if p in d), default=None) for p in ("display", "visibility"))
    if display is None and ("hidden" in own or (node.tag == "dialog" and "open" not in own)):
        return False, visible
    return display is None or display[-1] != "none", visible if visibility is None or visibility[-1] == "inherit" else visibility[-1] not in ("hidden", "collapse")


def _chosen(select: Node) -> list[Node | str]:
    """The options that a closed selection box shows."""
    options, todo = [], list(reversed(select.children))
    while todo:
        node = todo.pop()
        if isinstance(node, Node):
            options += [node] if node.tag == "option" else []
            todo += reversed(node.children)
    chosen = [o for o in options if "selected" in o.attributes]
    if "multiple" in select.attributes:
        return options
    return chosen[-1:] or options[:1]


def _span(node: Node, name: str, most: int) -> int:
    value = node.attributes.get(name, "").strip()
    return max(1, min(most, int(value))) if value.isascii() and value.isdigit() and len(value) < 9 else 1


def _aligned(rows: list[list[Cell]]) -> list[str]:
    """Table rows with each column's cells below each other; a cell of several lines takes
    several. Text is never cut, but columns are set apart by MOST_WIDTH at most and begin
    no farther right than MOST_INDENT, so padding stays in proportion to the page."""
    grid, taken, widths = [], {}, {}
    for number, row in enumerate(rows):
        column, placed = 0, []
        for text, across, down in row:
            while taken.get(column, 0) > number:
                column += 1
            lines = text.split("\n")
            placed.append((column, lines))
            width = min(MOST_WIDTH, max(map(len, lines))) if across == 1 else 0
            widths[column] = max(widths.get(column, 0), width)
            if down > 1:
                taken.update(dict.fromkeys(range(column, min(column + across, MOST_COLUMNS)), number + down))
            column += across
        grid.append(placed)
    starts, at = {}, 0
    for column in sorted(widths):
        starts[column] = min(at, MOST_INDENT)
        at += widths[column] + 2
    lines = []
    for placed in grid:
        row = [""] * max((len(cell) for _, cell in placed), default=0)
        for column, cell in placed:
            for i, text in enumerate(cell):
                if text:
                    row[i] = (row[i] + "  " if row[i] else "").ljust(starts[column]) + text
        lines += [line.rstrip() for line in row]
    return lines


def render(page: str | None) -> str:
    """All visible text of a page; empty for null and for pages that show none."""
    builder = TreeBuilder()
    builder.feed(page or "")
    builder.close()
    flows, exact = [Flow()], 0
    todo: list[tuple[Node | str, bool, bool]] = [(builder.root, False, True)]
    while todo:  # a stack of its own, as pages may be nested more deeply than Python allows
        node, leaving, visible = todo.pop()
        if isinstance(node, str):
            if visible and (flows[-1].tag not in ("table", "tr") or node.strip()):
                flows[-1].add(node, exact > 0)
            continue
        if leaving:
            exact -= node.tag in ("pre", "textarea")
            _leave(node, flows)
            continue
        taken, visible = _shown(node, builder.styles, visible)
        if not taken or node.tag in UNSEEN:
            continue
        if node.tag == "br":
            flows[-1]._end_line(keep=True)
        elif node.tag == "img":
            flows[-1].add(node.attributes.get("alt", "") if visible else "", False)
        else:
            exact += node.tag in ("pre", "textarea")
            _enter(node, flows)
            todo.append((node, True, visible))
            children = _chosen(node) if node.tag == "select" else node.children
            todo.extend((child, False, visible) for child in reversed(children))
    flows[0].end_block(False)
    return "\n".join(flows[0].lines)


def _enter(node: Node, flows: list[Flow]) -> None:
    tag = node.tag
    if tag in BLOCKS:
        nested = tag in ("ul", "ol") and any(f.tag == "li" for f in flows)
        flows[-1].end_block(tag in SPACED and not nested)
    if tag == "li":
        lists = flows[-1]
        lists.items += 1
        flows.append(Flow("li", f"{lists.items}. " if lists.tag == "ol" else "- "))
    elif tag in ("ul", "ol", "table", "tr", "td", "th", "blockquote"):
        flows.append(Flow(tag))
        if tag == "ol" and node.attributes.get("start", "").isdecimal():
            flows[-1].items = int(node.attributes["start"]) - 1


def _leave(node: Node, flows: list[Flow]) -> None:
    tag, own = node.tag, flows[-1]
    if tag in ("li", "ul", "ol", "table", "tr", "td", "th", "blockquote"):
        flows.pop()
        own.end_block(False)
        outer = flows[-1]
        if tag in ("td", "th") and outer.tag == "tr":
            outer.rows.append([("\n".join(own.lines), _span(node, "colspan", MOST_ACROSS), _span(node, "rowspan", MOST_DOWN))])
        elif tag == "tr" and outer.tag == "table":
            outer.rows.append([cell for row in own.rows for cell in row] + ([("\n".join(own.lines), 1, 1)] if own.lines else []))
        elif tag in ("table", "tr"):
            outer.put(own.lines + _aligned(own.rows if tag == "table" else [[c for r in own.rows for c in r]]))
        else:
            indent = " " * len(own.marker) if tag == "li" else "  " if tag == "blockquote" else ""
            outer.put([(own.marker if i == 0 else indent if line else "") + line if tag == "li" else (indent + line if line else line) for i, line in enumerate(own.lines)])
    if tag in BLOCKS:
        nested = tag in ("ul", "ol") and any(f.tag == "li" for f in flows)
        flows[-1].end_block(tag in SPACED and not nested)
    elif tag == "tr":
        flows[-1].end_block(False)


def extract_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``pages`` as struct ``row``, with ``text``, all
    visible text of ``html``. Null and empty pages have an empty text."""

    def run(batches):
        for batch in batches:
            texts = [render(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    rows = pages.select(F.struct(*keep).alias("row"), "html")
    return rows.mapInArrow(run, rows.select("row", F.lit("").alias("text")).schema)


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"), ["page_id"]).select("row.page_id", "text")
