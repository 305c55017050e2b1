"""Small synthetic input tables with low-cardinality values, so ties and collisions are common.

The text payloads are deliberately corrupted for testing.
"""

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from factorpanel.operators.screen import INPUTS
from tests import samples
from tests.helpers import INF, NAN, append_input_file

TICKERS = [
    "A",
    "a",
    "A ",
    "B",
    "Å",
    "XOSL:Z",
    "\N{GRINNING FACE}",
    "Ａ",
    "C'; --",
    "D.ST",
]
CODES = ["AB C", "Do", "E", "D", "^GDAXI", "Z"]
SYMBOLS = [
    "^GDAXI",
    "AB-C.ST",
    "D.OL",
    "D.ST",
    "Do.ST",
    "E.HE",
    "E.CO",
    "Z.OL",
    "x.y.",
    "plain",
]
AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    1.0,
    1.0,
    2.0,
    2.0,
    3.5,
    -1.0,
    0.015625,
    100.0,
    105.0,
]
TIMES = [
    datetime(2023, 3, 26, 2, 30),
    datetime(2023, 12, 27, 8),
    datetime(2023, 12, 27, 23, 59, 59, 999_999),
    datetime(2023, 12, 28, 8),
    datetime(2024, 1, 1),
    datetime(2024, 3, 30, 2, 30),
    datetime(2024, 3, 31, 2, 30),
]
RATIO_LABELS = [
    "Earnings Per Share SEK",
    "Earnings Per Share CHF",
    "earnings per share",
    "Book Value Per Share * EUR",
    "Return on Assets %",
    "Return on Invested Capital %",
    "Long-Term Debt",
    "Long term debt",
    "Revenue SEK Mil",
    "Shares Mil",
    "EUSEKR/Café `x`.y",
    "Ticker",
    "***",
]
TITLES = ["Basic"] * 2 + [
    "Diluted",
    "Basic_nos",
    "Revenue",
    "REVENUE USD",
    "EBITDA",
    "Assets",
    "",
]
EXPORT_CORRUPTIONS = [
    ("\n", "\r\n"),
    ("\n", " \t\n\xa0"),
    ("Key ratios for Alfa\nFinancials\n", ""),
    ("Key ratios for Alfa", "\n,,,,,early"),
    ("Financials", "Figures"),
    ("Part 11\n", ""),
    ("Part 5", "Part five, renamed"),
    ("2019-09", "2019-13"),
    ("2019-09", "2020-02"),
    ("70,69", "n/a,69"),
    ("70,69", " +.5 ,69.,1,2"),
    ("COGS", '"Cost, ""net"""'),
    ("COGS,70,69,71,67,66", '"a,b,c,d,e,f"'),
    ("COGS,70,69,71,67,66\n", ""),
    ("Year,,3,", "Year,,unwanted,"),
    ("SEK Mil", "Mil"),
    ("SEK", "CHF"),
]
PAGE_CORRUPTIONS = [
    ("div", "DIV"),
    ("2022-09", "2022-9"),
    ("2022-09", "2023-02"),
    ('fyenumber="9"', 'fyenumber="Sep"'),
    ("'SEK'", "EUR"),
    ("rf_table", "rf_tables"),
    ("<div>Assets</div>", "Assets"),
    ("<div>Assets", '<div title="A &amp; B > C">Assets'),
    (">Revenue<", "> Re<b>ven</b>ue&nbsp;<!-- x --><"),
    ('id="label_i0"', 'id="label_i0" style="color:red;display:none"'),
    ('_i1"', '_i1_padding"'),
    (' rawvalue="7"', ""),
    ('<div rawvalue="1e3">', '<div rawvalue="0"></div><div rawvalue=" 1e3 ">'),
]


def _random_sample(rng: Random, population, max_size: int, least: int = 1) -> list:
    return rng.sample(list(population), rng.randint(least, max_size))


def _random_downloads(rng: Random, max_per_ticker: int) -> list[tuple[str, datetime]]:
    return [
        (ticker, fetched_at)
        for ticker in TICKERS
        for fetched_at in _random_sample(rng, TIMES, max_per_ticker)
    ]


def _random_amounts(rng: Random) -> dict[int, float | None]:
    return {
        year: rng.choice(AMOUNTS) for year in _random_sample(rng, range(2021, 2025), 4)
    }


def _corrupt_text(
    rng: Random, text: str, corruptions: list[tuple[str, str]], max_corruptions: int
) -> str:
    for old, new in _random_sample(rng, corruptions, max_corruptions, least=0):
        text = text.replace(old, new)
    return text


def _random_listing_row(rng: Random) -> list[str]:
    code = rng.choice(["", "", "OSE: "]) + rng.choice(CODES)
    fields = [
        "Name",
        code,
        rng.choice(["SEK", "EUR", "NOK", "DKK", "?", ""]),
        rng.choice(TICKERS),
    ]
    return fields[: rng.choice([0, 1, 3, 4, 4, 4, 4])]


def listing_files(rng: Random) -> Iterator[tuple]:
    yield from [("empty.txt", b""), ("oslo.txt", b"Zeta\tOSE: Z\n\xff\t\nshort")]
    yield "all.txt", "".join(
        f"x\t{rng.choice(CODES[:2])}\tSEK\t{t}\n" for t in TICKERS
    ).encode()
    for name in [
        "nordic.txt",
        "copenhagen.txt",
        "Oslo.txt",
        "oslo_copenhagen.txt",
        "list.TXT",
    ]:
        lines = [
            rng.choice(["\t", "\t\t"]).join(_random_listing_row(rng)).encode()
            for _ in range(9)
        ]
        endings = [b"\n", b"\n", b"\xe2\x82\n", b"\t\r\n"]
        yield name, b"".join(line + rng.choice(endings) for line in lines)


def listing_pages(rng: Random) -> Iterator[tuple]:
    for url in ["example.test/oslo", "example.test/copenhagen", "example.test/nordic"]:
        for fetched_at in _random_sample(rng, TIMES, 6, least=4):
            page = samples.make_listing_page(
                *[_random_listing_row(rng) for _ in range(rng.randint(0, 6))]
            )
            replacements = [
                ("td", "TD"),
                (">E<", "><b><i>E</i></b><"),
                (">B<", ">B<br><"),
            ]
            variants = [page.replace(old, new) for old, new in replacements]
            yield url, fetched_at, rng.choice([None, f"<!--{page}-->", *variants])


def ratio_layout(_: Random) -> list[tuple]:
    return samples.RATIO_LAYOUT


def ratio_payloads(rng: Random) -> Iterator[tuple]:
    yield from [("blank", TIMES[0], " \n\t"), ("null", TIMES[0], None)]
    for ticker, fetched_at in _random_downloads(rng, 5):
        yield ticker, fetched_at, _corrupt_text(
            rng, samples.RATIO_EXPORT, EXPORT_CORRUPTIONS, 2
        )


def statement_payloads(rng: Random) -> Iterator[tuple]:
    for index, body in enumerate([None, "", "[]", '{"result": 1}', '{"result": ""}']):
        yield from samples.make_download(f"broken {index}", TIMES[0], balance=body)
    for ticker, fetched_at in _random_downloads(rng, 5):
        for report_type in _random_sample(
            rng, ["is", "bs", "cf", "xx"], 4, least=rng.choice([3, 4, 4])
        ):
            ids = [f"i{rng.randint(0, 3)}" for _ in range(5)]
            a, b, c, d, e = [
                samples.label(label_id, rng.choice(TITLES)) for label_id in ids
            ]
            first = rng.choice([a, samples.nest_lines(a)])
            labels = first + samples.nest_lines(b, samples.nest_lines(c), d) + e
            rows = [
                samples.make_data_row(
                    label_id,
                    *_random_sample(rng, [7, -2.5, "1e3", "—", "NaN"], 2, least=0),
                )
                for label_id in ids
                if rng.random() < 0.7
            ]
            page = samples.make_statement_page(labels, samples.nest_lines(*rows))
            corrupted_page = _corrupt_text(rng, page, PAGE_CORRUPTIONS, 1)
            yield ticker, fetched_at, report_type, samples.make_response(corrupted_page)


def prices(rng: Random) -> Iterator[tuple]:
    year_ends = [
        date(year, 12, day) for year in range(2013, 2026) for day in (24, 25, 28, 31)
    ]
    consecutive_days = [date(2024, 1, 1) + timedelta(offset) for offset in range(100)]
    for symbol in SYMBOLS:
        days = _random_sample(rng, year_ends, 40, least=8) + _random_sample(
            rng, consecutive_days, 100
        )
        for day in [*days, date(2023, 2, 28)]:
            for fetched_at in _random_sample(rng, TIMES, 3):
                yield symbol, day, rng.choice(
                    [*AMOUNTS, 4.0, 5.0, 6.0, 50.0]
                ), fetched_at
    yield from [
        ("^GDAXI", day, rng.uniform(90, 110), datetime(2025, 1, 1))
        for day in consecutive_days
    ]
    yield "never priced", date(2020, 12, 28), NAN, TIMES[0]


def price_sheets(rng: Random) -> Iterator[tuple]:
    days = [None, date(2023, 2, 28), date(2024, 1, 2), date(2026, 1, 2)]
    for sheet_id in range(12):
        quotes = [
            {
                "trade_date": rng.choice(days),
                "closes": rng.choices(AMOUNTS, k=rng.randint(0, 6)),
            }
            for _ in range(4)
        ]
        quotes = rng.choice(
            [None, [], [None, {"trade_date": days[1]}, *quotes], quotes, quotes]
        )
        yield sheet_id, rng.choice(TIMES[-3:]), rng.choices(
            [None, *SYMBOLS[:4]], k=4
        ), quotes


def ratio_facts(rng: Random) -> Iterator[tuple]:
    for ticker, fetched_at in _random_downloads(rng, 3):
        currency = rng.choice(["SEK", "CHF"])
        month = rng.choice([2, 9, 12])
        for section_no in _random_sample(rng, range(3), 3):
            section_name = rng.choice(
                [f"Money {currency}", "Key Profitability", "key profitability!"]
            )
            for row_no, row_label in enumerate(
                rng.choices(RATIO_LABELS, k=rng.randint(1, 7))
            ):
                facts = samples.make_ratio_facts(
                    ticker,
                    row_label,
                    _random_amounts(rng),
                    row_no,
                    section_no,
                    fetched_at,
                    currency,
                    month,
                )
                yield from [(*fact[:4], section_name, *fact[5:]) for fact in facts]
    for row_no, amount in enumerate([0.0, -0.0, None, NAN, 0.0]):
        yield from samples.make_ratio_facts(
            "twins", f"Twin {row_no}", {2022: amount}, row_no
        )


def statement_facts(rng: Random) -> Iterator[tuple]:
    for ticker, fetched_at in _random_downloads(rng, 4):
        for report_type in _random_sample(rng, ["is", "bs", "cf", "xx"], 4, least=2):
            month = rng.choice([9, 12, 12, 12])
            for item_no in _random_sample(rng, range(9), 9, least=3):
                title = rng.choice([*TITLES, "Long-term debt", "Net income", "é" * 501])
                parent_no = rng.choice([item_no, item_no - 1, item_no - 1, 0, 20])
                yield from samples.make_statement_facts(
                    ticker,
                    report_type,
                    item_no,
                    title,
                    _random_amounts(rng),
                    parent_no,
                    fetched_at,
                    month,
                )


def statement_units(rng: Random) -> Iterator[tuple]:
    for ticker in TICKERS:
        for fetched_at in _random_sample(rng, TIMES, 7, least=4):
            yield ticker, fetched_at, rng.randint(1, 12), rng.choice(
                ["SEK", "SEK", "EUR"]
            )


def saved_panel(rng: Random) -> Iterator[dict]:
    for ticker in [*TICKERS, *(f"T{index}" for index in range(50))]:
        currency = rng.choice([None, "USD", "USD", "USD", "usd"])
        is_improving = rng.random() < 0.6
        for year in _random_sample(
            rng, [2016, 2018, 2019, 2020, 2021, 2022, 2023, 2024], 8
        ):
            inputs = {name: rng.choice(AMOUNTS) for name in INPUTS}
            if is_improving:
                increasing_cols = [
                    "roa",
                    "ocf",
                    "current_ratio",
                    "gross_margin",
                    "asset_turnover",
                ]
                inputs |= dict.fromkeys(increasing_cols, year - 2000.0)
                inputs |= {"shares_basic": rng.choice([1e2, 1e2, 1e2, 3e3, 1e5])}
                inputs |= {
                    name: rng.choice([2.0, 4.0, 5.0]) for name in ("eoy_price", "bvps")
                }
            inputs["winner_12m"] = rng.choice([None, 0, 0, 1, 1, 2])
            yield {
                "ticker": ticker,
                "fiscal_year": year,
                "currency": currency,
                **inputs,
            }


def filed_facts(rng: Random):
    return statement_facts(rng)


def write_tables(data_dir: Path, seed: int) -> None:
    """Write every input table, adding duplicates and shuffling rows where the table allows it."""
    rng = Random(seed)
    for generate_rows in (listing_files, ratio_layout, price_sheets):
        append_input_file(data_dir, generate_rows.__name__, generate_rows(rng))
    for generate_rows in (
        listing_pages,
        ratio_payloads,
        statement_payloads,
        prices,
        ratio_facts,
        statement_facts,
        statement_units,
        saved_panel,
        filed_facts,
    ):
        rows = list(generate_rows(rng))
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        append_input_file(data_dir, generate_rows.__name__, rows[::2])
        append_input_file(data_dir, generate_rows.__name__, rows[1::2])
