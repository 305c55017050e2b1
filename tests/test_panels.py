"""Tests for metric keys, panels, redundant columns and statement trees."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from factorpanel.operators import trees
from factorpanel.operators.duplicates import (
    find_duplicate_columns,
    find_redundant_columns,
)
from factorpanel.operators.metrics import to_long_metrics, ratio_lines, statement_lines
from factorpanel.operators.panel import build_panel, combine_panel, ratio_inputs
from factorpanel.plans import panels
from factorpanel.plans.catalog import load_reference_sql
from factorpanel.plans.inputs import Inputs
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    fetch_time,
    append_input_file,
    month_end,
    get_physical_plan,
    sorted_rows,
    run_sql,
)
from tests.samples import make_ratio_facts, make_statement_facts


def test_metric_keys_strip_currency_and_suffix_duplicates(table):
    facts = [
        *make_ratio_facts(
            "A", "Net Income CHF Mil", {2015: None}, 0, currency="CHF", month=9
        ),
        *make_ratio_facts(
            "A", "net income USD mil", {2015: 2, 2016: 3}, 0, 1, currency="CHF", month=9
        ),
        *make_ratio_facts("A", "Straße sek", {2015: 4}, 1, 1, currency="CHF", month=9),
        *make_ratio_facts(
            "A", "Superseded", {2015: 9}, fetched_at=fetch_time(1, year=2020)
        ),
    ]
    assert sorted_rows(
        to_long_metrics(ratio_lines(table("ratio_facts", facts * 2)))
    ) == [
        ("A", 2014, "NETINCOMEMIL1", None),
        ("A", 2014, "NETINCOMEMIL1_2", 2),
        ("A", 2014, "STRASSESEK1", 4),
    ]


def test_disambiguates_share_titles_and_ignores_incomplete_downloads(table):
    facts = make_statement_facts("A", "bs", 0, "Basic", {2020: 7})
    for item_no, title in enumerate(["Basic", "Diluted", "Basic", "Diluted", "Basic"]):
        facts += make_statement_facts("A", "is", item_no, title, {2020: item_no})
    facts += make_statement_facts(
        "A", "bs", 0, "Unfinished", {2020: 8}, fetched_at=fetch_time(2)
    )
    units_df = table(
        "statement_units",
        [("A", fetch_time(1), 12, "SEK"), ("A", fetch_time(3), 12, "EUR")],
    )
    metrics_df = to_long_metrics(
        statement_lines(table("statement_facts", facts), units_df)
    )
    assert dict(sorted_rows(metrics_df.select("metric_key", "amount"))) == {
        "BASIC2": 7,
        "BASIC_EPS2": 0,
        "DILUTED_EPS2": 1,
        "BASIC_NOS2": 2,
        "DILUTED_NOS2": 3,
        "BASIC_NOS2_2": 4,
    }


def test_ratio_inputs_accepts_custom_keys_and_year_basis(table):
    facts = make_ratio_facts("A", "Own ROA", {2020: 5}, month=6)
    facts += make_ratio_facts("A", "Own ROA", {2020: 6}, 1, month=6)
    keys = {"roa": "OWNROA1", "second": "OWNROA1_2", "absent": "NOSUCH1"}
    panel_df = ratio_inputs(
        ratio_lines(table("ratio_facts", facts)), keys, year_basis="end"
    )
    assert sorted_rows(panel_df.select("fiscal_year", *keys, "eps")) == [
        (2020, 5, 6, None, None)
    ]


def test_extra_metrics_become_zero_filled_columns(spark, sample_dir):
    extra_keys = {"pay.ables": "PAYABLES2", "absent": "NOSUCH2"}
    panel_pdf = panels.combined_panel(
        spark, sample_dir, statement_keys=extra_keys
    ).toPandas()
    wide_pdf = panels.statement_metrics(
        spark, sample_dir, wide_keys=["PAYABLES2"]
    ).toPandas()
    joined_pdf = panel_pdf.merge(wide_pdf, "left", ["ticker", "fiscal_year"])
    assert joined_pdf["pay.ables"].any() and not joined_pdf["absent"].any()
    assert joined_pdf["pay.ables"].equals(joined_pdf["PAYABLES2"].fillna(0))


def test_combine_panel_propagates_currency_and_rejects_duplicate_keys(spark):
    ratios_df = spark.sql(
        "VALUES ('A', 2010, 1D), ('B', 2010, NULL) AS r(ticker, fiscal_year, roa)"
    )
    statements_df = spark.sql(
        "VALUES ('A', 2020, 'SEK', 5D) s(ticker, fiscal_year, currency, cash)"
    )
    labels_df = spark.sql(
        """VALUES ('A', 'A.ST', 2010, 9D, 1), ('A', 'A.CO', 2010, NULL, 0)
           AS l(ticker, symbol, year, eoy_price, winner_12m)"""
    )
    assert sorted_rows(combine_panel(ratios_df, statements_df, labels_df)) == [
        ("A", 2010, "SEK", 1, 0, 0, 0),
        ("B", 2010, None, 0, 0, 0, 0),
    ]
    with pytest.raises(PySparkException, match="more than one row"):
        combine_panel(ratios_df.union(ratios_df), statements_df, labels_df).collect()


def test_ratio_panel_uses_one_scan_and_two_shuffles(spark, sample_dir):
    plan = get_physical_plan(panels.ratio_panel(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert re.search(
        r"WindowGroupLimit.*Partial", plan
    ), "old downloads skip the second shuffle"


def test_core_plans_limit_shuffles_and_deduplicate_early(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    screen_plan = get_physical_plan(inputs.screen_with_outcomes())
    assert screen_plan.count("Exchange") == 1 and "partial_collect_set" in screen_plan
    panel_plan = get_physical_plan(build_panel(*inputs.panel_sources(2025)))
    assert (
        len(re.findall(r"\bExchange", panel_plan)) <= 9
        and "FullOuter" not in panel_plan
    )
    assert (
        inputs.ratio_lines(["NETINCOMEMIL1"]).count() < inputs.ratio_lines().count() / 3
    )


DUPLICATE_COLUMN_FACTS = [
    *make_ratio_facts("A", "a", {2020: 1, 2021: None}, 0),
    *make_ratio_facts("A", "b", {2020: 1}, 1),
    *make_ratio_facts("A", "c.`x`", {2020: 1, 2021: 2}, 2),
    *make_ratio_facts("A", "d", {2020: 1, 2021: None}, 3),
    *make_ratio_facts("B", "b", {2020: None}, 0),
]


def test_pruned_panel_is_written_in_wide_format(spark, tmp_path):
    append_input_file(tmp_path, "ratio_facts", DUPLICATE_COLUMN_FACTS)
    workspace = Workspace(spark, str(tmp_path / "out"))
    panels.ratio_columns_pruned(spark, str(tmp_path), workspace.root)
    wide_df = workspace.load("pruned_ratio_panel").drop("period_end", "currency")
    assert wide_df.columns == ["ticker", "fiscal_year", "C.`X`1", "D1"]
    assert sorted_rows(wide_df) == [
        ("A", 2020, 1, 1),
        ("A", 2021, 2, None),
        ("B", 2020, None, None),
    ]


@pytest.mark.parametrize("options", [{}, {"group_columns": 128}])
def test_300_metrics_round_trip_as_columns(spark, tmp_path, options):
    facts = [make_ratio_facts("A", f"m{n:03d}", {2020: n}, n)[0] for n in range(300)]
    append_input_file(
        tmp_path, "ratio_facts", [*facts, *make_ratio_facts("B", "m299", {2020: -1})]
    )
    workspace = Workspace(spark, str(tmp_path / "out"))
    panels.ratio_columns_pruned(spark, str(tmp_path), workspace.root, **options)
    wide_df = workspace.load("pruned_ratio_panel").drop(
        "fiscal_year", "period_end", "currency"
    )
    assert wide_df.columns == ["ticker", *(f"M{n:03d}1" for n in range(300))]
    assert sorted_rows(wide_df) == [("A", *range(300)), ("B", *[None] * 299, -1)]


def test_finds_redundant_columns_in_wide_table(spark):
    wide_df = spark.sql(
        """VALUES (1, 1D, 1D, 1D, 1D, 1, 2D), (2, NULL, double('NaN'), 2D, NULL, 2, 1D)
           AS wide(id, a, b, c, `d.d`, integers, swapped)"""
    )
    assert find_redundant_columns(wide_df, ["id"]) == {"a": "d.d", "b": "d.d"}
    assert find_redundant_columns(wide_df, ["id"], keep_first=True) == {
        "b": "a",
        "d.d": "a",
    }
    assert find_redundant_columns(wide_df.drop("a", "b"), ["id"]) == {}


def test_hash_collisions_do_not_cause_false_duplicates(table, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("bigint"))
    duplicates_df = find_duplicate_columns(
        ratio_lines(table("ratio_facts", DUPLICATE_COLUMN_FACTS))
    )
    assert sorted_rows(duplicates_df) == [("A1", "D1"), ("B1", "D1")]


@pytest.mark.parametrize(
    ("trace", "job"),
    [
        (trees.item_paths, "statement_tree_paths"),
        (trees.subtotal_checks, "statement_tree_rollup"),
    ],
)
def test_multi_block_trees_match_reference_sql(spark, awkward_dir, trace, job):
    items_df = trees.get_latest_items(read_table(spark, awkward_dir, "statement_facts"))
    assert_same_rows(
        trace(items_df, block_items=2), run_sql(awkward_dir, load_reference_sql(job))
    )


def test_subtotal_checks_handle_deep_trees(table):
    depth = 3 * trees.BLOCK_ITEMS
    chain = [
        make_statement_facts("A", "bs", n, "x", {2020: 5}, n - 1)[0]
        for n in range(depth + 1)
    ]
    checks_df = trees.subtotal_checks(
        trees.get_latest_items(table("statement_facts", chain))
    )
    expected = [
        ("A", "bs", n, month_end(2020), 1, 0, 5.0, 5.0, True) for n in range(depth)
    ]
    assert_same_rows(checks_df, expected)
