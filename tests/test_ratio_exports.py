"""Tests for parsing, validating and loading ratio exports. Malformed exports are synthetic."""

import csv
from datetime import date
from random import Random

from pyspark.sql import functions as F

from factorpanel.functions.text import csv_cells
from factorpanel.plans import ingest
from factorpanel.sinks.workspace import Workspace
from tests.helpers import fetch_time, append_input_file, sorted_rows
from tests.samples import RATIO_EXPORT, RATIO_LAYOUT


def write_exports(input_dir, bodies: dict[str, str | None]) -> str:
    append_input_file(input_dir, "ratio_layout", RATIO_LAYOUT)
    append_input_file(
        input_dir,
        "ratio_payloads",
        [(ticker, fetch_time(1), body) for ticker, body in bodies.items()] * 2,
    )
    return str(input_dir)


def test_csv_cells_match_stdlib_csv_reader(spark):
    rng = Random(5)
    lines = {
        "".join(rng.choices(',,"" a\\', k=rng.randint(1, 12))) for _ in range(3000)
    }
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    for line, cells in sorted_rows(
        lines_df.withColumn("cells", csv_cells(F.col("line")))
    ):
        assert cells == next(csv.reader([line])), line


def test_valid_export_loads_as_typed_facts(spark, tmp_path):
    facts_df = ingest.load_ratios(spark, write_exports(tmp_path, {"A": RATIO_EXPORT}))
    revenue_df = facts_df.filter("section_no = 0 AND row_no = 0").drop(
        "ticker", "fetched_at"
    )
    line_item = ("SEK", 0, "Key Financials SEK", 0, "Revenue SEK Mil")
    assert sorted_rows(revenue_df) == [
        (*line_item, date(2019, 9, 30), 1000.0),
        (*line_item, date(2020, 9, 30), 1100.0),
        (*line_item, date(2021, 9, 30), None),
        (*line_item, date(2022, 9, 30), 1300.0),
        (*line_item, date(2023, 9, 30), 1350.0),
    ]
    assert facts_df.count() == 12 * 5
    assert facts_df.filter("section_no = 3").isEmpty()


def test_quarantines_only_invalid_exports_with_reject_reason(spark, tmp_path):
    invalid_cases = [
        (None, "empty_body"),
        (" \r\n\t", "empty_body"),
        (",,,,,\n" + RATIO_EXPORT, "data_first"),
        ("<html>Service unavailable</html>", "few_sections"),
        (RATIO_EXPORT.partition("Part 11")[0], "few_sections"),
        (RATIO_EXPORT.replace("2019-09", "2019-13").replace("70", "x"), "bad_period"),
        *[
            (RATIO_EXPORT.replace("70", text), "bad_number")
            for text in ("n/a", "NaN", "1d", "1 0")
        ],
        (RATIO_EXPORT.replace("SEK Mil", "sek Mil"), "no_currency"),
        (RATIO_EXPORT.replace("Financials", "Renamed"), "no_currency"),
    ]
    bodies = {f"{n:02}": body for n, (body, _) in enumerate(invalid_cases)}
    valid_body = RATIO_EXPORT.replace(",,3,", ",,unwanted text,").replace("\n", " \r\n")
    workspace = Workspace(spark, str(tmp_path / "out"))
    facts_df = ingest.load_ratios(
        spark, write_exports(tmp_path, {**bodies, "ok": valid_body}), workspace.root
    )
    assert sorted_rows(facts_df.groupBy("ticker").count()) == [("ok", 60)]
    assert [
        (body, reason)
        for *_, reason, body in sorted_rows(workspace.load("ratio_quarantine"))
    ] == invalid_cases


def test_widest_row_sets_period_count_and_period_end_handles_leap_year(spark, tmp_path):
    body = RATIO_EXPORT.replace("2019-09", "2019-02").replace("3,3.1", "3,3.1,9")
    facts_df = ingest.load_ratios(spark, write_exports(tmp_path, {"A": body}))
    last_year_df = facts_df.filter("year(period_end) = 2024")
    assert sorted_rows(last_year_df.select("row_no", "period_end", "amount")) == [
        (0, date(2024, 2, 29), None),
        (1, date(2024, 2, 29), 9.0),
    ]


def test_long_sections_and_cells_are_not_truncated(spark, tmp_path):
    rows = "".join(f'Line {n},1,2,"3,000",4,5\n' for n in range(20_000))
    body = RATIO_EXPORT + rows + '"' + 'a""' * 100_000 + '",,,,,'
    facts_df = ingest.load_ratios(spark, write_exports(tmp_path, {"A": body}))
    last_section_df = facts_df.filter("section_no = 11")
    assert sorted_rows(
        last_section_df.selectExpr("max(row_no)", "max(length(row_label))")
    ) == [(20_001, 200_000)]
