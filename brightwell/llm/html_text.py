"""Visible text of web pages, laid out as a browser would place it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
UNSEEN = frozenset("head script style title template iframe noembed noframes datalist object audio video canvas".split())
# Parts of drawings and formulas that only serve others.
UNDRAWN = {
    "svg": frozenset("defs desc metadata symbol clippath mask marker pattern".split()),
    "math": frozenset(("annotation", "annotation-xml")),
}
# Line breaks around each block, by tag: 1 begins a new line, 2 leaves an empty one.
BLOCKS = {
    **dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split(), 2),
    **dict.fromkeys(
        "html body div article section nav aside header footer main address form fieldset legend details summary "
        "figcaption caption li dt dd center dir menu dialog hgroup search option optgroup tr thead tbody tfoot".split(),
        1,
    ),
}
CELLS = ("td", "th")
# What a start tag closes, and the elements beyond which it does not look.
IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu", "dir")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "option": (("option",), ("select", "datalist")),
    "tr": (("tr", *CELLS), ("table",)),
    "td": (CELLS, ("tr", "table")),
    "th": (CELLS, ("tr", "table")),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", "caption"), ("table",))),
    "body": (("head",), ()),
}
# What may stand in a head; anything else ends it.
IN_HEAD = frozenset("head html base basefont bgsound link meta noframes noscript script style template title".split())
WIDEST_COLUMN = 40

# A quote opens a value only right after an equals sign; elsewhere it is an ordinary character.
_NAME, _EQUALS = r"[^ \t\n\f\r/>][^ \t\n\f\r/>=]*+", r"[ \t\n\f\r]*+=[ \t\n\f\r]*+"
_MARKUP = re.compile(
    r"<!--(?:.*?(?:-->|\Z))|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)"
    rf"(?P<attributes>(?:[ \t\n\f\r/]++|{_NAME}(?:{_EQUALS}(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^ \t\n\f\r>\"'][^ \t\n\f\r>]*+|))?+)*+)"
    r"(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(rf"({_NAME})(?:{_EQUALS}(?:\"([^\"]*+)\"?|'([^']*+)'?|([^ \t\n\f\r>\"'][^ \t\n\f\r>]*+)|))?+")
_BLANK = re.compile(r"[ \t\n\f\r]+")
_ABSENT = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
_INTEGER = re.compile(r"[ \t\n\f\r]*([-+]?[0-9]{1,9})(?![0-9])")
# What buttons made by an input show if they have no value.
BUTTONS = {"submit": "Submit", "reset": "Reset", "button": ""}
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_FEATURE = re.compile(r"\(\s*(?:(min-|max-)?([a-z-]+)\s*(?::\s*([^()]+?))?|([^()]*[<>=][^()]*))\s*\)")
_LENGTH = re.compile(r"([\d.]+)(px|em|rem|)")
# A normal screen, with lengths in pixels.
SCREEN = {
    **{"width": 1280.0, "device-width": 1280.0, "height": 720.0, "device-height": 720.0},
    **{"orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine", "color": "8"},
    **{"prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference", "prefers-contrast": "no-preference", "scripting": "enabled"},
}
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>]|\Z)", re.I) for tag in RAW}


@dataclass
class Flow:
    """Text that runs on, with the breaks that its blocks ask for."""

    parts: list[str] = field(default_factory=list)
    breaks: int = 0
    space: bool = False

    def block(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def put(self, text: str) -> None:
        if self.parts:
            # Preformatted text may have ended its last line itself.
            self.parts.append("\n" * (self.breaks - self.parts[-1].endswith("\n")) if self.breaks else " " * self.space)
        self.parts.append(text)
        self.breaks, self.space = 0, False

    def write(self, text: str) -> None:
        """Text with its white space collapsed."""
        words = _BLANK.sub(" ", text)
        if core := words.strip(" "):
            self.space |= words[0] == " "
            self.put(core)
            self.space = words[-1] == " "
        elif words:
            self.space = True

    def text(self) -> str:
        return "".join(self.parts).rstrip("\n")


@dataclass
class Element:
    """An open element: where its text goes, and what it adds when it ends.

    Nothing inside an absent element shows. Inside an invisible one, parts that
    are visible again do, and inside a shut one its summary.
    """

    tag: str
    flow: Flow
    preserved: bool = False
    absent: bool = False
    invisible: bool = False
    shut: bool = False
    drawn: bool = False
    marker: str = ""
    number: int = 0
    rows: list[list[str]] | None = None
    span: tuple[int, int] = (1, 1)
    held: dict[int, int] = field(default_factory=dict)

    @property
    def hidden(self) -> bool:
        return self.absent or self.invisible or self.shut

    def next_row(self) -> None:
        """Begin a row; columns not reached in the last one are a row further down their spans."""
        reached = len(self.rows[-1]) if self.rows else 0
        self.held = {k: n - (k >= reached and bool(self.rows)) for k, n in self.held.items() if n > 0}
        self.rows.append([])

    def add_cell(self, text: str, span: tuple[int, int]) -> None:
        if not self.rows:
            self.rows.append([])
        row = self.rows[-1]
        while self.held.get(len(row), 0) > 0:
            self.held[len(row)] -= 1
            row.append("")
        if span[1] > 1:
            self.held.update((len(row) + k, span[1] - 1) for k in range(span[0]))
        row += [text] + [""] * (span[0] - 1)


def aligned(rows: list[list[str]]) -> str:
    """Rows of cells in columns; a cell wider than WIDEST_COLUMN runs over its column."""
    lines = [[cell.split("\n") for cell in row] for row in rows]
    widths = [0] * max(map(len, lines), default=0)
    for row in lines:
        for k, cell in enumerate(row):
            widths[k] = max(widths[k], *(min(len(line), WIDEST_COLUMN) for line in cell))
    text = []
    for row in lines:
        for at in range(max(map(len, row), default=0)):
            line = ((cell[at] if at < len(cell) else "").ljust(width) for cell, width in zip(row, widths))
            text.append("  ".join(line).rstrip())
    return "\n".join(text)


def _pixels(length: str) -> float | None:
    found = _LENGTH.fullmatch(length.strip())
    return float(found[1]) * (16 if "em" in found[2] else 1) if found and found[1].count(".") < 2 and found[1] != "." else None


def _has_feature(term: str) -> bool | None:
    """Whether SCREEN has a media feature; None if that is not known."""
    found = _FEATURE.fullmatch(term)
    if not found:
        return None
    bound, name, value, compared = found.groups()
    if compared:
        parts = re.split(r"\s*([<>]=?|=)\s*", compared.strip())
        sides = [SCREEN.get(p, _pixels(p)) for p in parts[::2]]
        if not all(isinstance(s, float) for s in sides):
            return None
        signs = {"<": float.__lt__, "<=": float.__le__, ">": float.__gt__, ">=": float.__ge__, "=": float.__eq__}
        return all(signs[sign](a, b) for a, sign, b in zip(sides, parts[1::2], sides[1:]))
    mine = SCREEN.get(name)
    if mine is None or value is None:
        return None if mine is None else True
    if isinstance(mine, str):
        return None if bound else mine == value
    length = _pixels(value)
    if length is None:
        return None
    return mine >= length if bound == "min-" else mine <= length if bound == "max-" else mine == length


def on_screen(media: str) -> bool:
    """Whether one of these media queries surely holds on a normal screen."""

    def term(text: str) -> bool | None:
        if text.startswith("not "):
            held = term(text[4:].strip())
            return None if held is None else not held
        return text in ("all", "screen") if re.fullmatch(r"[a-z]+", text) else _has_feature(text)

    def holds(query: str) -> bool:
        whole = re.fullmatch(r"(not|only)\s+([a-z].*)", query, re.S)
        either = [[term(t) for t in re.split(r"\s+and\s+", part)] for part in re.split(r"\s+or\s+", whole[2] if whole else query)]
        if whole and whole[1] == "not":
            return all(False in terms for terms in either)
        return any(all(terms) for terms in either)

    return not media.strip() or any(holds(q.strip()) for q in media.lower().split(","))


def style_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Selectors and declarations of the rules that hold on a normal screen."""
    blocks, text = [["", True, ""]], ""
    for part in re.split(r"([{}])", _COMMENT.sub(" ", sheet)):
        if part == "{":
            before, _, head = text.rpartition(";")
            head, inside = head.strip(), blocks[-1]
            if inside[0]:
                inside[2] += before + ";"
            # Rules inside other rules have longer selectors than they show.
            holds = inside[1] and not inside[0]
            if head.startswith("@"):
                name, _, query = head[1:].replace("(", " (", 1).partition(" ")
                holds = inside[1] and (name.lower() in ("layer", "supports") or name.lower() == "media" and on_screen(query))
                head = inside[0]
            blocks.append([head, holds, ""])
        elif part == "}" and len(blocks) > 1:
            selectors, holds, body = blocks.pop()
            if holds and selectors:
                yield selectors, body + text
        text = "" if part in ("{", "}") else part


def _integer(value: str | None, otherwise: int) -> int:
    """The number that an attribute begins with."""
    found = _INTEGER.match(value or "")
    return int(found[1]) if found else otherwise


def _number(value: str | None, most: int) -> int:
    return min(int(value), most) if value and value.isascii() and value.isdigit() else 1


class Page:
    """Builds the tree of open elements and lays out their text as they end."""

    def __init__(self) -> None:
        self.open = [Element("", Flow())]
        self.absent: set[str] = set()
        self.visibility: dict[str, bool] = {}
        self.count: Counter[str] = Counter()
        self.tables: list[Element] = []

    def style(self, sheet: str) -> None:
        """Remember the tags, classes and ids that a style sheet hides or makes visible."""
        for selectors, body in style_rules(sheet):
            absent, visibility = _ABSENT.search(body), _VISIBILITY.search(body)
            if absent or visibility:
                names = [s.strip() for s in selectors.split(",") if re.fullmatch(r"\s*[.#]?[\w-]+\s*", s)]
                self.absent.update(names if absent else ())
                self.visibility.update((n, visibility[1].lower() == "visible") for n in names if visibility)

    def _is_absent(self, tag: str, attributes: dict[str, str], names: list[str]) -> bool:
        if tag in UNSEEN or any(tag in parts and self.count[kind] for kind, parts in UNDRAWN.items()):
            return True
        if "hidden" in attributes or tag == "dialog" and "open" not in attributes:
            return True
        return bool(_ABSENT.search(attributes.get("style", ""))) or not self.absent.isdisjoint(names)

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        """The new element, with what hides it and what it takes over from the one around it."""
        above = self.open[-1]
        names = [tag, *("." + c for c in attributes.get("class", "").split()), "#" + attributes.get("id", "")]
        mine = Element(tag, above.flow, above.preserved or tag in ("pre", "textarea"))
        mine.absent = above.absent or above.shut and tag != "summary" or self._is_absent(tag, attributes, names)
        own = _VISIBILITY.search(attributes.get("style", ""))
        visible = [self.visibility[n] for n in names if n in self.visibility] + ([own[1].lower() == "visible"] if own else [])
        mine.invisible = not visible[-1] if visible else above.invisible
        mine.shut = tag == "details" and "open" not in attributes
        # In drawings and formulas a tag can end itself.
        mine.drawn = tag in ("svg", "math") or above.drawn and tag != "foreignobject"
        return mine

    def _find(self, tags: tuple[str, ...], limits: tuple[str, ...]) -> int:
        """Position of the outermost such element inside the nearest limit, or 0."""
        found = 0
        if any(self.count[t] for t in tags):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag in limits:
                    break
                if self.open[at].tag in tags:
                    found = at
        return found

    def _leave_head(self) -> None:
        if self.open[-1].tag == "head":
            self.close(len(self.open) - 1)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag not in IN_HEAD:
            self._leave_head()
        if tag in IMPLIED_ENDS and (at := self._find(*IMPLIED_ENDS[tag])):
            self.close(at)
        elif tag in BLOCKS and tag not in ("html", "body", "option", "optgroup") and (at := self._find(("p",), ("table", *CELLS, "button"))):
            self.close(at)
        if tag in CELLS and self.open[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self.start("tr", {})
        above = self.open[-1]
        if tag == "br":
            above.flow.breaks += not above.hidden
            above.flow.space = False
        if tag in VOID:
            if tag == "hr" and not above.hidden:
                above.flow.block(BLOCKS[tag])
            kind = attributes.get("type", "").lower()
            if tag == "input" and kind in BUTTONS and not self._element(tag, attributes).hidden:
                above.flow.write(attributes.get("value", BUTTONS[kind]))
            return
        if tag == "text" and self.count["svg"] and not above.hidden:
            # Each label of a drawing has a place of its own.
            above.flow.space = True
        mine = self._element(tag, attributes)
        if not mine.hidden:
            if tag in BLOCKS:
                above.flow.block(self._breaks(tag))
            if tag == "tr" and self.tables:
                self.tables[-1].next_row()
            if tag == "ol":
                mine.number = _integer(attributes.get("start"), 1) - 1
            if tag == "li":
                above.number = _integer(attributes.get("value"), above.number + 1)
                mine.marker = f"{above.number}. " if above.tag == "ol" else "- "
            if tag == "table":
                mine.rows = []
                self.tables.append(mine)
            if tag in CELLS:
                mine.span = _number(attributes.get("colspan"), 100), _number(attributes.get("rowspan"), 1000)
            if tag in ("li", "table", *CELLS):
                mine.flow = Flow()
        self.open.append(mine)
        self.count[tag] += 1

    def _breaks(self, tag: str) -> int:
        """A list inside a list item only begins a new line."""
        return 1 if tag in ("ul", "ol") and self.count["li"] else BLOCKS[tag]

    def close(self, at: int) -> None:
        """End the element at this position and all inside it."""
        while len(self.open) > at:
            done = self.open.pop()
            self.count[done.tag] -= 1
            above = self.open[-1].flow
            if done.hidden:
                continue
            if done.rows is not None:
                self.tables.pop()
            if done.tag in CELLS and self.tables:
                self.tables[-1].add_cell(done.flow.text(), done.span)
                continue
            if done.flow is not above:
                text = done.flow.text()
                if done.rows is not None:
                    text = "\n".join(filter(None, (text, aligned([r for r in done.rows if any(r)]))))
                if done.marker and text:
                    text = done.marker + text.replace("\n", "\n" + " " * len(done.marker))
                if text:
                    above.put(text)
            if done.tag in BLOCKS or done.tag in CELLS:
                above.block(self._breaks(done.tag) if done.tag in BLOCKS else 1)

    def end(self, tag: str) -> None:
        limits = () if tag in ("table", "tr", "tbody", "thead", "tfoot", "body", "html", *CELLS) else ("table", *CELLS)
        for at in range(len(self.open) - 1 if self.count[tag] else 0, 0, -1):
            if self.open[at].tag == tag:
                return self.close(at)
            if self.open[at].tag in limits:
                return None
        return self.start("br", {}) if tag == "br" else None

    def text(self, text: str) -> None:
        if text.strip(" \t\n\f\r"):
            self._leave_head()
        top = self.open[-1]
        if top.hidden or not text:
            return
        text = unescape(text)
        if not top.preserved:
            top.flow.write(text)
        else:
            top.flow.put(text.replace("\r\n", "\n"))


def visible_text(html: str) -> str:
    """All text that the page shows.

    Blocks begin on lines of their own, paragraphs, headings, lists and tables
    after an empty line; list items have a dash or their number, and table cells
    stand in columns. Preformatted text keeps its lines. Hidden are elements that
    browsers never render as text, closed details and dialogs, and those hidden by
    an attribute, an inline style or a simple rule of a style sheet before them
    that holds on a normal screen. Broken markup is read as far as it goes.
    """
    page, at = Page(), 0
    while found := _MARKUP.search(html, at):
        page.text(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag and found["end"]:
            page.end(tag)
        elif tag:
            attributes = {k.lower(): unescape(a or b or c) for k, a, b, c in _ATTRIBUTE.findall(found["attributes"])}
            page.start(tag, attributes)
            if tag in ("pre", "textarea"):
                # A line break right after the tag is not part of the text.
                at += 2 * html.startswith("\r\n", at) or html.startswith("\n", at)
            if page.open[-1].drawn and page.open[-1].tag == tag and found["attributes"].endswith("/") and _ATTRIBUTE.sub("", found["attributes"]).endswith("/"):
                page.end(tag)
            elif tag in RAW:
                stop = _RAW_END[tag].search(html, at)
                inside = html[at : stop.start() if stop else len(html)]
                if tag != "style":
                    page.text(inside)
                elif on_screen(attributes.get("media", "")):
                    page.style(inside)
                at = stop.start() if stop else len(html)
    page.text(html[at:])
    page.close(1)
    return page.open[0].flow.text()


def html_text(html: Column) -> Column:
    """The visible text of each page; null gives the empty text."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([visible_text(h or "") for h in pages], dtype=object)

    return text(html.cast("string"))
