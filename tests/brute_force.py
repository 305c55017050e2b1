"""Brute-force reference parsers for the HTML inputs, sharing no code with the library.

A page is stored as a flat list of elements, each with a list of its ancestors. Every lookup is a
linear scan of the page's elements.
"""

import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tests.helpers import read_input_table, month_end

REPORT_ORDER = ("is", "bs", "cf")


@dataclass(eq=False)
class Tag:
    name: str
    attributes: dict
    ancestors: list["Tag"]
    content: list = field(default_factory=list)

    def has_class(self, name: str) -> bool:
        return name in self.attributes.get("class", "").split()

    def children(self) -> list["Tag"]:
        return [node for node in self.content if isinstance(node, Tag)]

    def text(self) -> str:
        return "".join(
            node if isinstance(node, str) else node.text() for node in self.content
        )

    def only_text(self) -> str | None:
        if len(self.content) != 1:
            return None
        return self.content[0].only_text() if self.children() else self.content[0]


class Page(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.top = Tag("", {}, [])
        self.path, self.tags = [self.top], []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.tags.append(Tag(tag, dict(attrs), list(self.path)))
        self.path[-1].content.append(self.tags[-1])
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(self.tags[-1])

    def handle_endtag(self, tag):
        if indices := [
            i for i, open_tag in enumerate(self.path) if open_tag.name == tag
        ]:
            del self.path[indices[-1] :]

    def handle_data(self, data):
        self.path[-1].content.append(data)

    def inside(self, ancestor: Tag | None, name: str) -> list[Tag]:
        return [
            tag for tag in self.tags if tag.name == name and ancestor in tag.ancestors
        ]

    def first(
        self, ancestor: Tag | None, name="div", of_class=None, with_id=None
    ) -> Tag | None:
        for tag in self.inside(ancestor, name):
            id_matches = with_id in (None, tag.attributes.get("id"))
            if id_matches and (of_class is None or tag.has_class(of_class)):
                return tag
        return None

    def lines(self, container: Tag | None, id_prefix: str) -> list[Tag]:
        return [
            tag
            for tag in self.tags
            if container in tag.ancestors
            and all(
                ancestor.has_class("r_content")
                for ancestor in tag.ancestors[len(container.ancestors) + 1 :]
            )
            and re.fullmatch(f"{id_prefix}.*(?<!padding)", tag.attributes.get("id", ""))
            and "display:none" not in tag.attributes.get("style", "")
        ]


def parse_listing_tables(data_dir: str) -> dict[tuple, list[list]]:
    """Return the company table's rows by ``url, fetched_at``, skipping pages without the table."""
    tables = {}
    for record in read_input_table(data_dir, "listing_pages").to_pylist():
        page = Page(record["html"] or "")
        if table := page.first(page.top, "table", with_id="listedCompanies"):
            rows = [page.inside(row, "td") for row in page.inside(table, "tr")[1:]]
            fields = [[cell.only_text() for cell in row[:-1]] for row in rows]
            tables[record["url"], record["fetched_at"]] = fields
    return tables


def number(text: str | None) -> float | None:
    is_number = re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text or "")
    return float(text) if is_number else None


class Response:
    """A statement response parsed into ``header``, ``items`` and ``rows``."""

    def __init__(self, body: str | None):
        try:
            html = json.loads(body)["result"]
        except (TypeError, ValueError, KeyError):
            html = None
        self.has_page = isinstance(html, str)
        page = Page(html if self.has_page else "")
        labels = page.first(page.first(page.top, of_class="left"))
        data_table = page.first(
            page.first(page.top, of_class="main"), of_class="rf_table"
        )
        self.header = self._header(page, labels, data_table)
        lines = page.lines(labels, "label")
        self.items = [self._item(page, labels, lines, line) for line in lines]
        self.rows = [
            (
                row.attributes["id"][5:],
                [cell.attributes.get("rawvalue") for cell in row.children()],
            )
            for row in page.lines(data_table, "data")
        ]

    @staticmethod
    def _header(page: Page, labels: Tag | None, data_table: Tag | None) -> tuple:
        years = page.first(data_table, with_id="Year")
        units = getattr(
            page.first(labels, with_id="unitsAndFiscalYear"), "attributes", {}
        )
        first_period = page.first(years)
        period_match = first_period and re.fullmatch(
            r"(\d{4})-(0[1-9]|1[0-2])", first_period.text()
        )
        return (
            period_match and month_end(int(period_match[1]), int(period_match[2])),
            years and len(years.children()),
            int(units["fyenumber"]) if units.get("fyenumber", "").isdigit() else None,
            units.get("currency"),
        )

    @staticmethod
    def _item(page: Page, container: Tag, lines: list[Tag], line: Tag) -> tuple:
        parent_tag = line.ancestors[-1]
        caption = page.first(line)
        preceding_lines = [
            tag for tag in page.tags[: page.tags.index(parent_tag)] if tag in lines
        ]
        parent_no = (
            lines.index(line) if parent_tag is container else len(preceding_lines) - 1
        )
        title = caption and caption.attributes.get("title", caption.text())
        return parent_no, line.attributes["id"][6:], title

    def cells_by_item(self) -> dict[int, list] | None:
        """Return each data row's raw cells by item index, or None if a row matches no item."""
        ids = [label_id for _, label_id, _ in self.items]
        cells = {}
        for label_id, row in self.rows:
            start = max(cells, default=-1) + 1
            if label_id not in ids[start:]:
                return None
            cells[ids.index(label_id, start)] = row
        return cells

    def fault(self) -> str | None:
        if not self.has_page:
            return "bad_json"
        if None in self.header:
            return "bad_header"
        if any(title is None for *_, title in self.items):
            return "bad_label"
        if self.cells_by_item() is None:
            return "orphan_data"
        if any(None in row or len(row) > self.header[1] for _, row in self.rows):
            return "bad_cells"
        return None

    def facts(self) -> list[tuple]:
        (start, num_periods, *_), cells = self.header, self.cells_by_item()
        return [
            (
                item_no,
                parent_no,
                title,
                month_end(start.year + offset, start.month),
                number(text),
            )
            for item_no, (parent_no, _, title) in enumerate(self.items)
            for offset, text in enumerate(
                (cells.get(item_no, []) + [None] * num_periods)[:num_periods]
            )
        ]


def parse_responses(data_dir: str) -> dict[tuple, Response]:
    """Parse responses of known report types, keyed by ``ticker, fetched_at, report_type``."""
    rows = [
        tuple(row.values())
        for row in read_input_table(data_dir, "statement_payloads").to_pylist()
    ]
    return {row[:3]: Response(row[3]) for row in rows if row[2] in REPORT_ORDER}


def load_statements(data_dir: str) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Return the facts and units of valid downloads, and the first failure of each invalid one."""
    downloads = defaultdict(dict)
    for (*key, report_type), response in parse_responses(data_dir).items():
        downloads[tuple(key)][report_type] = response
    facts, units, rejects = [], [], []
    for key, reports in downloads.items():
        failures = [
            reports[kind].fault() if kind in reports else "missing_report"
            for kind in REPORT_ORDER
        ]
        if any(failures):
            rejects.append(
                next((*key, *pair) for pair in zip(REPORT_ORDER, failures) if pair[1])
            )
            continue
        unit = reports["cf"].header[2:]
        units.append((*key, *unit))
        facts += [
            (*key, kind, *fact, *unit)
            for kind in reports
            for fact in reports[kind].facts()
        ]
    return facts, units, rejects
