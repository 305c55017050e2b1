"""Synthetic provider documents and facts. All companies and figures are fictional."""

import json
from collections.abc import Sequence
from datetime import datetime

from tests.helpers import fetch_time, month_end

RATIO_LAYOUT = [
    (0, "Financials", "Key Financials"),
    (1, "Profitability", "Key Margins % of Sales"),
    (2, "Profitability", "Key Profitability"),
    *[(number, f"Part {number}", f"Key Part {number}") for number in range(4, 12)],
]

_PERIODS = "2019-09,2020-09,2021-09,2022-09,TTM"

RATIO_EXPORT = f"""Key ratios for Alfa
Financials
,{_PERIODS}
Revenue SEK Mil,"1,000","1,100",,"1,300",1.35e3
Earnings Per Share SEK,2,2.2,-0.5,3,3.1

Profitability
Margins % of Sales,{_PERIODS}
COGS,70,69,71,67,66

Profitability,{_PERIODS}
Return on Assets %,4,5,-1,6,6
""" + "".join(
    f"Part {number}\nYear over Year,,{number},,,4\n" for number in range(3, 12)
)


def label(label_id: str, title: str) -> str:
    """Build the HTML label for a statement line item."""
    return f'<div id="label_{label_id}"><div>{title}</div></div>'


def make_data_row(label_id: str, *values: object) -> str:
    """Build the HTML row of values for a statement line item."""
    cells = "".join(f'<div rawvalue="{value}">shown</div>' for value in values)
    return f'<div id="data_{label_id}">{cells}</div>'


def nest_lines(*lines: str) -> str:
    """Wrap lines as children of the preceding line item."""
    return f'<div class="open r_content">{"".join(lines)}</div>'


def make_statement_page(
    labels: str = label("i1", "Revenue"),
    rows: str = make_data_row("i1", 100, 120),
    first_period: str = "2022-09",
    currency: str = "SEK",
) -> str:
    """Build an HTML statement page with two periods."""
    return f"""<div class="left pane"><div>
        <div id=unitsAndFiscalYear fyenumber="9" currency='{currency}'></div><br>{labels}
        </div></div><div class="main"><div class="rf_table">
        <div id="Year"><div>{first_period}</div> <div>ignored</div></div>{rows}</div></div>"""


def make_response(page: str) -> str:
    """Wrap a page in a JSON response body."""
    return json.dumps({"result": page})


def make_download(
    ticker: str, fetched_at: datetime = fetch_time(1), **bodies: str | None
) -> list[tuple]:
    """Build a download's three response rows; ``income``, ``balance`` or ``cash`` overrides a body."""
    report_types = {"income": "is", "balance": "bs", "cash": "cf"}
    default_body = make_response(make_statement_page())
    return [
        (ticker, fetched_at, code, bodies.get(name, default_body))
        for name, code in report_types.items()
    ]


def make_listing_page(*rows: Sequence[str]) -> str:
    """Build an HTML listing page with a header row and a trailing link cell in each data row."""
    cells = [
        "".join(f"<td>{cell}</td>" for cell in (*row, "<a href=x>pdf</a>"))
        for row in rows
    ]
    body = "".join(f"<tr>{row}</tr>\n" for row in cells)
    return f'<html><p>Shares<table id="listedCompanies"><tr><th>Name</th></tr>{body}</table>'


def make_ratio_facts(
    ticker: str,
    row_label: str,
    amounts: dict[int, float | None],
    row_no: int = 0,
    section_no: int = 0,
    fetched_at: datetime = fetch_time(1),
    currency: str = "SEK",
    month: int = 12,
) -> list[tuple]:
    """Build fact rows for one ratio from amounts keyed by period-end year."""
    common_fields = (
        ticker,
        fetched_at,
        currency,
        section_no,
        f"Part {section_no}",
        row_no,
        row_label,
    )
    return [
        (*common_fields, month_end(year, month), amount)
        for year, amount in amounts.items()
    ]


def make_statement_facts(
    ticker: str,
    report_type: str,
    item_no: int,
    title: str,
    amounts: dict[int, float | None],
    parent_no: int | None = None,
    fetched_at: datetime = fetch_time(1),
    month: int = 12,
) -> list[tuple]:
    """Build fact rows for one line item from amounts keyed by period-end year."""
    common_fields = (
        ticker,
        fetched_at,
        report_type,
        item_no,
        item_no if parent_no is None else parent_no,
    )
    return [
        (*common_fields, title, month_end(year, month), amount)
        for year, amount in amounts.items()
    ]
