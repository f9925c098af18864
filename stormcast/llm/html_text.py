"""Visible text of web pages, laid out as a browser would: blocks, lists and aligned table cells."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from stormcast.llm.tables import corpus_table

PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = PARAGRAPHS | set(
    "address article aside body dd details div dt fieldset figcaption footer form header html legend li main nav section summary "
    "option tr td th thead tbody tfoot caption".split()
)
NEVER_SHOWN = set("head script style template noscript title meta link iframe object datalist".split())
NOT_DRAWN = set("defs desc metadata symbol annotation annotation-xml".split())
"""Parts of drawings and formulas that browsers do not show."""
IN_HEAD = set("html head title meta link base script style template noscript".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends these open elements, looking no further up than the named containers.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
} | dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}))
HIDDEN_STYLE = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
WIDEST_PADDING = 40


@dataclass
class Flow:
    """Lines of one stretch of page: the page itself or one table cell."""

    lines: list[str] = field(default_factory=list)
    inline: list[str] = field(default_factory=list)
    prefix: str = ""
    gap: bool = False

    def end_line(self, gap: bool = False) -> None:
        line = "".join(self.inline).strip(" ")
        self.inline = []
        if line:
            self.add(self.prefix + line)
            self.prefix = " " * len(self.prefix)
        self.gap |= gap

    def add(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.append(line)


class Renderer(HTMLParser):
    """Keeps a stack of open elements and, for every open table, its rows of finished cells."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []
        self.flows = [Flow()]
        self.tables: list[list[list[Flow]]] = []
        self.lists: list[int | None] = []

    def hidden(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in IMPLIED_ENDS:
            self.end_through(*IMPLIED_ENDS[tag])
        elif tag in BLOCKS:
            self.end_through({"p"}, BLOCKS - {"p"})
        named = dict(attrs)
        hidden = self.hidden() or tag in NEVER_SHOWN or "hidden" in named or bool(HIDDEN_STYLE.search(named.get("style") or ""))
        hidden |= tag in NOT_DRAWN and any(t in ("svg", "math") for t, _ in self.open)
        if tag == "body":
            self.end_through({"head"}, set())
            hidden = "hidden" in named or bool(HIDDEN_STYLE.search(named.get("style") or ""))
        if not hidden:
            self.show_start(tag)
        if tag not in VOID:
            self.open.append((tag, hidden))

    def end_head(self) -> None:
        """Content that cannot stand in the head ends it, whether or not a tag does."""
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def show_start(self, tag: str) -> None:
        flow = self.flows[-1]
        if tag in ("br", "text"):
            flow.end_line()
        elif tag in BLOCKS:
            flow.end_line(tag in PARAGRAPHS and not (tag in ("ul", "ol") and self.lists))
        if tag in ("ul", "ol"):
            self.lists.append(0 if tag == "ol" else None)
        elif tag == "li":
            depth = "  " * max(len(self.lists) - 1, 0)
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
                flow.prefix = f"{depth}{self.lists[-1]}. "
            else:
                flow.prefix = f"{depth}- "
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(Flow())
            self.tables[-1][-1].append(self.flows[-1])

    def end_through(self, tags: set[str], stop: set[str]) -> None:
        """Closes elements up to the outermost of ``tags`` that lies below every element of ``stop``."""
        last = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                last = i
            elif self.open[i][0] in stop:
                break
        while last is not None and len(self.open) > last:
            self.show_end(*self.open.pop())

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not any(t == "p" for t, _ in self.open):
            self.flows[-1].end_line(True)
        scope = {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html") else {"table"} - {tag}
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                while len(self.open) > i:
                    self.show_end(*self.open.pop())
                break
            if self.open[i][0] in scope:
                break

    def show_end(self, tag: str, hidden: bool) -> None:
        if hidden:
            return
        if tag in BLOCKS or tag == "text":
            self.flows[-1].end_line(tag in PARAGRAPHS and not (tag in ("ul", "ol") and len(self.lists) > 1))
        if tag in ("ul", "ol") and self.lists:
            self.lists.pop()
        if tag == "li":
            self.flows[-1].prefix = ""
        elif tag in ("td", "th") and self.tables and len(self.flows) > 1:
            self.flows.pop()
        elif tag == "table" and self.tables:
            self.lay_out(self.tables.pop())
            self.flows[-1].gap = True

    def lay_out(self, rows: list[list[Flow]]) -> None:
        """Adds a table's rows; cells line up in columns, padded to ``WIDEST_PADDING`` characters at most."""
        widths: dict[int, int] = {}
        for row in rows:
            for i, cell in enumerate(row):
                widths[i] = max([widths.get(i, 0), *(min(len(line), WIDEST_PADDING) for line in cell.lines)])
        for row in rows:
            for k in range(max((len(cell.lines) for cell in row), default=0)):
                line = [(c.lines[k] if k < len(c.lines) else "").ljust(widths[i]) for i, c in enumerate(row)]
                self.flows[-1].add("  ".join(line).rstrip())

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self.end_head()
        if self.hidden() or not data:
            return
        flow = self.flows[-1]
        if any(t == "pre" for t, _ in self.open[-8:]):
            *full, rest = data.split("\n")
            for line in full:
                flow.add("".join([*flow.inline, line]))
                flow.inline = []
            flow.inline.append(rest)
            return
        text = re.sub(r"[ \t\n\r\f]+", " ", data)
        if text[0] == " " and (not flow.inline or flow.inline[-1].endswith(" ")):
            text = text[1:]
        if text:
            flow.inline.append(text)

    def result(self) -> str:
        self.close()
        while self.open:
            self.show_end(*self.open.pop())
        self.flows[0].end_line()
        return "\n".join(self.flows[0].lines).strip("\n")


def page_text(html: str | None) -> str:
    """The visible text of one page; empty for null or empty markup."""
    renderer = Renderer()
    renderer.feed(html or "")
    return renderer.result()


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, html): ``page_id, text``, all visible text of the page.

    Scripts, styles, the head and elements hidden by attribute or inline style are left
    out. Tags that authors leave out are implied. Null or empty markup gives an empty
    text. Repeated rows give repeated results; other columns are ignored.
    """

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"].array, "text": [page_text(html) for html in batch["html"]]})

    return pages.select("page_id", "html").mapInPandas(render, "page_id long, text string")


def web_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(corpus_table(spark, data_dir, "pages"))
