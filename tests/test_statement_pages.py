"""Tests for parsing, validating and loading statements. Malformed responses are synthetic."""

from collections import defaultdict
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from factorpanel.functions import markup
from factorpanel.plans import ingest
from factorpanel.plans.catalog import load_reference_sql
from factorpanel.sinks.workspace import Workspace
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    fetch_time,
    append_input_file,
    sorted_rows,
    run_sql,
)
from tests.samples import (
    make_data_row,
    make_download,
    label,
    nest_lines,
    make_response,
    make_statement_page,
)


def test_headers_items_and_cells_match_brute_force(spark, data_dir):
    responses = brute_force.parse_responses(data_dir).items()
    assert_same_rows(
        ingest.statement_headers(spark, data_dir),
        [(*key, *parsed.header) for key, parsed in responses],
    )
    assert_same_rows(
        ingest.statement_hierarchy(spark, data_dir),
        [
            (*key, n, *item)
            for key, parsed in responses
            for n, item in enumerate(parsed.items)
        ],
    )
    assert_same_rows(
        ingest.statement_cells(spark, data_dir),
        [
            (*key, data_no, label_id, period_no, brute_force.number(text))
            for key, parsed in responses
            for data_no, (label_id, cells) in enumerate(parsed.rows)
            for period_no, text in enumerate(cells)
        ],
    )


def test_facts_units_and_rejects_match_brute_force(spark, data_dir, tmp_path):
    facts, units, rejects = brute_force.load_statements(data_dir)
    assert facts and rejects
    workspace = Workspace(spark, str(tmp_path))
    assert_same_rows(ingest.load_statements(spark, data_dir, workspace.root), facts)
    assert_same_rows(workspace.load("statement_units"), units)
    assert_same_rows(workspace.load("statement_quarantine").drop("body"), rejects)
    assert_same_rows(ingest.statement_rejects(spark, data_dir), rejects)


def test_failing_companies_match_brute_force(spark, data_dir):
    attempts = defaultdict(dict)
    for export in run_sql(data_dir, load_reference_sql("ratio_verdicts")).to_pylist():
        attempts[export["ticker"], "ratios"][export["fetched_at"]] = export["reason"]
    _, units, rejects = brute_force.load_statements(data_dir)
    for ticker, fetched_at, *_ in units:
        attempts[ticker, "statements"][fetched_at] = None
    for ticker, fetched_at, _, reason in rejects:
        attempts[ticker, "statements"][fetched_at] = reason

    expected = []
    for key, reasons in attempts.items():
        latest_time = max(reasons)
        success_times = [time for time, reason in reasons.items() if not reason]
        if reasons[latest_time]:
            failure_count = len(reasons) - len(success_times)
            expected.append(
                (
                    *key,
                    latest_time,
                    reasons[latest_time],
                    failure_count,
                    max(success_times, default=None),
                )
            )
    assert_same_rows(ingest.failing_companies(spark, data_dir), expected)


def test_loads_tree_with_hidden_lines_duplicate_ids_and_short_rows(spark, tmp_path):
    labels = (
        '<div id="label_i1"><div title="Revenue &amp; fees">Rev...</div></div>'
        + label("g1", "Per share")
        + '<div id="label_h" style="display:none"><div>Hidden</div></div>'
        + nest_lines(
            label("i2", "Basic"),
            '<div id="label_g1_padding"></div>',
            label("i2", "Diluted"),
        )
    )
    rows = make_data_row("i1", 100, "1.2e2") + nest_lines(
        make_data_row("i2", 2, "—"), make_data_row("i2", 3)
    )
    empty_reports = {"balance": make_response(make_statement_page("", ""))}
    empty_reports["cash"] = make_response(make_statement_page("", "", currency="EUR"))
    income = make_response(make_statement_page(labels, rows))
    append_input_file(
        tmp_path,
        "statement_payloads",
        make_download("A", income=income, **empty_reports),
    )

    facts_df = ingest.load_statements(spark, str(tmp_path))
    first_period = date(2022, 9, 30)
    second_period = date(2023, 9, 30)
    assert sorted_rows(
        facts_df.select("item_no", "parent_no", "title", "period_end", "amount")
    ) == [
        (0, 0, "Revenue & fees", first_period, 100.0),
        (0, 0, "Revenue & fees", second_period, 120.0),
        (1, 1, "Per share", first_period, None),
        (1, 1, "Per share", second_period, None),
        (2, 1, "Basic", first_period, 2.0),
        (2, 1, "Basic", second_period, None),
        (3, 1, "Diluted", first_period, 3.0),
        (3, 1, "Diluted", second_period, None),
    ]
    assert sorted_rows(facts_df.select("fiscal_year_end", "currency").distinct()) == [
        (9, "EUR")
    ]


def test_quarantine_records_first_error_of_first_invalid_report(spark, tmp_path):
    two_labels = label("i1", "One") + label("i2", "Two")
    invalid_cases = [
        (None, "bad_json"),
        ('{"result": ', "bad_json"),
        ('{"result": 7}', "bad_json"),
        ('["result"]', "bad_json"),
        (make_response("<p>No data"), "bad_header"),
        (make_response(make_statement_page(first_period="TTM")), "bad_header"),
        (
            make_response(make_statement_page('<div id="label_x">bare</div>')),
            "bad_label",
        ),
        (
            make_response(
                make_statement_page(
                    two_labels, make_data_row("i2") + make_data_row("i1")
                )
            ),
            "orphan_data",
        ),
        (
            make_response(make_statement_page(rows=make_data_row("i1", 1, 2, 3))),
            "bad_cells",
        ),
        (
            make_response(
                make_statement_page(rows='<div id="data_i1"><div>1</div></div>')
            ),
            "bad_cells",
        ),
    ]
    payloads = [
        make_download(str(n), balance=body, cash="")
        for n, (body, _) in enumerate(invalid_cases)
    ]
    append_input_file(
        tmp_path,
        "statement_payloads",
        sum(payloads, make_download("stopped")[:2] + make_download("ok")),
    )
    workspace = Workspace(spark, str(tmp_path / "out"))
    ingest.statement_rejects(spark, str(tmp_path), workspace.root)
    assert sorted_rows(workspace.load("statement_quarantine")) == [
        *[
            (str(n), fetch_time(1), "bs", reason, body)
            for n, (body, reason) in enumerate(invalid_cases)
        ],
        ("stopped", fetch_time(1), "cf", "missing_report", None),
    ]


SHARDS = [" ", *'< > </ /> <!-- <![ = " div table p td &# \ud800'.split()]


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(SHARDS)).map("".join), st.integers(0, 400))
def test_parsers_do_not_raise_on_malformed_markup(noise, offset):
    page = make_statement_page()
    malformed_page = page[:offset] + noise + page[offset:]
    assert markup.statement_outline(make_response(malformed_page)) is not None
    assert markup.listing_table(malformed_page) is None


def test_parses_nesting_deeper_than_recursion_limit():
    labels = "".join(
        label(str(n), "x") + '<div class="r_content">' for n in range(3000)
    )
    outline = markup.statement_outline(
        make_response(make_statement_page(labels + "</div>" * 3000, ""))
    )
    assert [item["parent_no"] for item in outline["items"]] == [0, *range(2999)]
