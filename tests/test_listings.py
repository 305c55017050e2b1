"""Tests for parsing listing files and pages and building the universe. All data is synthetic."""

import time
from itertools import pairwise
from random import Random

import pyarrow as pa

from factorpanel.functions.markup import listing_table
from factorpanel.plans import listings
from factorpanel.plans.catalog import load_reference_sql
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources.listings import LINES_PER_CHUNK, file_rows, read_listing_folder
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    fetch_time,
    append_input_file,
    sorted_rows,
    run_sql,
)
from tests.samples import make_listing_page


def test_symbols_are_derived_from_market_and_currency(spark, tmp_path):
    files = {
        "stockholm.txt": "Alfa\tALF B\tSEK\tSE1\n\nBeta\t\tBET\tEUR\tFI2",
        "copenhagen.txt": "Gamma\tGAMo A\tNOK\tDK3",
        "nordic.txt": "Delta\tDOLo\tNOK\tNO4\nShort\tS\nEta\tETA\tDKK\tDK5\nIota\tIOT\tISK\tIS6",
        "oslo.txt": "Zeta\tOSE: ZET B\nNameless",
        "empty.txt": "",
        "ignored.csv": "Alfa\tALF\tSEK\tSE1",
    }
    append_input_file(
        tmp_path,
        "listing_files",
        [(name, text.encode()) for name, text in files.items()],
    )
    workspace = Workspace(spark, str(tmp_path / "out"))
    assert_same_rows(
        listings.universe_from_files(spark, str(tmp_path), workspace.root),
        [
            ("stockholm.txt", 0, "SE1", "ALF-B.ST"),
            ("stockholm.txt", 1, "FI2", "BET.HE"),
            ("stockholm.txt", 2, None, "^GDAXI"),
            ("copenhagen.txt", 0, "DK3", "GAMo-A.CO"),
            ("copenhagen.txt", 1, None, "^GDAXI"),
            ("nordic.txt", 0, "NO4", "DOL.OL"),
            ("nordic.txt", 2, "DK5", "ETA.CO"),
            ("nordic.txt", 3, "IS6", "IOT.ST"),
            ("nordic.txt", 4, None, "^GDAXI"),
            ("oslo.txt", 0, "XOSL:ZET B", "ZET B.OL"),
            ("oslo.txt", 2, None, "^GDAXI"),
            ("empty.txt", 0, None, "^GDAXI"),
        ],
    )
    assert sorted_rows(workspace.load("listing_quarantine")) == [
        ("nordic.txt", 1, ["Short", "S"], "no_security_id"),
        ("oslo.txt", 1, ["Nameless"], "no_share_code"),
    ]


def test_listing_directory_input_matches_table_input(spark, tmp_path):
    files = {
        "første liste+1%.txt": b"A\tA\tSEK\tSE1\xff",
        "an empty.txt": b"",
        "notes.md": b"x",
    }
    append_input_file(tmp_path, "listing_files", files.items())
    listing_dir = tmp_path / "lists"
    listing_dir.mkdir()
    for name, content in files.items():
        (listing_dir / name).write_bytes(content)
    for job in (listings.listing_text_scan, listings.universe_from_files):
        assert_same_rows(
            job(spark, "unused", listing_dir=str(listing_dir)),
            job(spark, str(tmp_path)),
        )


def test_empty_file_names_preserve_uri_special_characters(spark, tmp_path):
    names = ["a b", "a+b", "a%20b", "100%", "a#b"]
    files = {f"{name}{size}.txt": b"x" * size for name in names for size in (0, 1)}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert_same_rows(read_listing_folder(spark, str(tmp_path)), files.items())


def test_invalid_utf8_handling_matches_python_decode(table):
    single_bytes = b"a~01\t\n\r\x00\x80\xbd\xbf\xc0\xc3\xe2\xed\xa0\xef\xf0\xf5"
    fragments = [bytes([byte]) for byte in single_bytes]
    fragments += [
        text.encode()
        for text in ("\ufffd", "\ufeff", "å", "\u2028", "\N{GRINNING FACE}")
    ]
    rng = Random(3)
    files = {
        f"{n}.txt": b"".join(rng.choices(fragments, k=rng.randint(0, 20)))
        for n in range(3000)
    }
    expected = []
    for name, content in files.items():
        split_lines = [
            line.split("\t") for line in content.decode(errors="ignore").split("\n")
        ]
        lines = [
            [field for field in line if field] for line in split_lines if any(line)
        ]
        expected += [(name, *row) for row in enumerate([*lines, None])]
    assert_same_rows(file_rows(table("listing_files", files.items())), expected)


def test_row_numbers_are_preserved_across_chunks(table):
    line_count = 2 * LINES_PER_CHUNK
    files_df = table(
        "listing_files", [("a.txt", "\n\n".join(map(str, range(line_count))).encode())]
    )
    expected = [(row_no, [str(row_no)]) for row_no in range(line_count)]
    assert_same_rows(
        file_rows(files_df).drop("file_name"), [*expected, (line_count, None)]
    )


def test_parses_cells_from_malformed_html(spark, tmp_path):
    page = """<!-- <table id="listedCompanies"><tr><tr><td>old<td></table> -->
        <script>document.write('<table id="listedCompanies">')</script>
        <table id=other><tr><tr><td>other<td></table>
        <TABLE title='a>b' ID=listedCompanies><tr><td>header<td>
        <tr><td><a href=/x/y/><b>A &amp; B</b></a><td> padded <td></td><td>a<br>b<td>link
        <tr><td>lonely</td></tr>
        <tr><td>1 < 2</td><td><img src=x></td><td>link</td></TABLE>"""
    append_input_file(
        tmp_path,
        "listing_pages",
        [
            ("u", fetch_time(1), page),
            ("u", fetch_time(1), page),
            ("u", fetch_time(2), None),
        ],
    )
    assert sorted_rows(
        listings.listing_html_scan(spark, str(tmp_path)).drop("url", "fetched_at")
    ) == [
        (0, 0, "A & B"),
        (0, 1, " padded "),
        (0, 2, None),
        (0, 3, None),
        (2, 0, "1 < 2"),
        (2, 1, None),
    ]


def test_markup_inside_text_only_elements_is_not_parsed():
    decoy = '<table id="listedCompanies"><tr><tr><td>decoy</table>'
    cells = [
        "A<script>x</script>",
        "<style>x&amp;</style>",
        "<textarea><b>&amp;</textarea>",
    ]
    page = f"<title>{decoy}</title><TEXTAREA rows=2>{decoy}</textarea >{make_listing_page(cells)}"
    assert listing_table(page)[1][:3] == [None, "x&amp;", "<b>&"]


def test_parses_overlong_character_references_and_unclosed_tags_quickly():
    cells = [f"&#{'9' * 5_000};", f"&#{'0' * 5_000}65;"]
    start_time = time.process_time()
    assert listing_table("<div>" * 40_000 + make_listing_page(cells))[1][:2] == [
        "\ufffd",
        "A",
    ]
    assert time.process_time() - start_time < 1


def test_page_cells_match_brute_force(spark, data_dir):
    expected = [
        (*fetch_key, row_no, field_no, text)
        for fetch_key, rows in brute_force.parse_listing_tables(data_dir).items()
        for row_no, row in enumerate(rows)
        for field_no, text in enumerate(row)
    ]
    assert_same_rows(listings.listing_html_scan(spark, data_dir), expected)


def test_universe_from_pages_matches_universe_from_files(spark, data_dir):
    def to_listing_line(url: str, fields: list) -> str:
        required_indices = (1,) if "oslo" in url else (1, 3)
        if any(
            index >= len(fields) or fields[index] is None for index in required_indices
        ):
            return "unusable"
        return "\t".join(["name", *[text or "unknown" for text in fields[1:4]]])

    latest_by_url = {
        url: rows
        for (url, _), rows in sorted(brute_force.parse_listing_tables(data_dir).items())
    }
    contents = [
        "\n".join(to_listing_line(url, row) for row in rows).encode()
        for url, rows in latest_by_url.items()
    ]
    files = pa.table(
        {"file_name": [f"{url}.txt" for url in latest_by_url], "file_bytes": contents}
    )
    expected = sorted_rows(
        run_sql(
            data_dir, load_reference_sql("universe_from_files"), listing_files=files
        )
    )
    assert_same_rows(
        listings.universe_from_pages(spark, data_dir),
        [(name.removesuffix(".txt"), *rest) for name, *rest in expected],
    )


def test_quarantines_failed_page_and_falls_back_to_previous_fetch(spark, tmp_path):
    page = make_listing_page(["Alfa", "ALF", "", "SE1"], ["Beta", "", "SEK", "SE2"])
    append_input_file(
        tmp_path,
        "listing_pages",
        [("u", fetch_time(1), page), ("u", fetch_time(2), "<h1>Try later</h1>")],
    )
    workspace = Workspace(spark, str(tmp_path / "out"))
    universe_df = listings.universe_from_pages(
        spark, str(tmp_path), workspace.root, benchmark="^X"
    )
    assert sorted_rows(universe_df) == [("u", 0, "SE1", "ALF.ST"), ("u", 2, None, "^X")]
    assert sorted_rows(
        workspace.load("listing_quarantine").select("fetched_at", "row_no", "reason")
    ) == [
        (fetch_time(1), 1, "no_share_code"),
        (fetch_time(2), None, "no_table"),
    ]


def test_listing_changes_match_brute_force(spark, data_dir):
    members = {
        fetch_key: {row[3] for row in rows if len(row) > 3} - {None}
        for fetch_key, rows in brute_force.parse_listing_tables(data_dir).items()
    }
    expected = [
        (
            *current,
            member,
            "added" if member in members[current] else "removed",
            previous[1],
        )
        for previous, current in pairwise(sorted(members))
        if previous[0] == current[0]
        for member in members[previous] ^ members[current]
    ]
    assert expected
    assert_same_rows(listings.listing_changes(spark, data_dir), expected)


def test_long_rename_chain_resolves_to_one_company(spark, tmp_path):
    ids = [f"ID{n:03}" for n in Random(1).sample(range(100), 40)]
    lines = [
        f"x\tS{n + offset}\tSEK\t{ticker}"
        for n, ticker in enumerate(ids)
        for offset in (0, 1)
    ]
    append_input_file(
        tmp_path,
        "listing_files",
        [("a.txt", "\n".join([*lines, "x\tX\tSEK\tS1.ST"]).encode())],
    )
    assert_same_rows(
        listings.company_identity_groups(spark, str(tmp_path)),
        [("S1.ST", "S1.ST", 1, 1), *[(ticker, min(ids), 40, 41) for ticker in ids]],
    )
