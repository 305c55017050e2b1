"""Jobs that build annual panels from stored facts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from factorpanel.defaults import AS_OF_YEAR
from factorpanel.models.filed_titles import match_titles_by_amount
from factorpanel.operators.duplicates import (
    find_duplicate_columns,
    drop_duplicate_columns,
    drop_duplicate_items,
)
from factorpanel.operators.metrics import (
    WIDE_KEY,
    to_long_metrics,
    metric_cells,
    apply_canonical_titles,
    statement_lines,
    to_wide_metrics,
)
from factorpanel.operators.panel import (
    RATIO_INPUTS,
    STATEMENT_INPUTS,
    build_panel,
    combine_metrics,
    ratio_inputs,
    statement_inputs,
)
from factorpanel.operators.trees import item_paths, get_latest_items, subtotal_checks
from factorpanel.plans.inputs import Inputs
from factorpanel.runtime import materialize
from factorpanel.sinks.column_groups import COLUMNS_PER_GROUP
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources.tables import DOWNLOAD_KEY


def ratio_metrics(
    spark: SparkSession, data_dir: str, wide_keys: Sequence[str] | None = None
) -> DataFrame:
    """Map every company's ratios to currency-independent metric keys.

    Returns long format by default, or wide format with one column per key in ``wide_keys``.
    """
    lines = Inputs(spark, data_dir).ratio_lines()
    if wide_keys:
        return to_wide_metrics(lines, {key: key for key in wide_keys})
    return to_long_metrics(lines, "section_no", "row_no")


def statement_metrics(
    spark: SparkSession, data_dir: str, wide_keys: Sequence[str] | None = None
) -> DataFrame:
    """Map the line items of the three financial statements to metric keys.

    Returns long format by default, or wide format with one column per key in ``wide_keys``.
    """
    lines = Inputs(spark, data_dir).statement_lines()
    if wide_keys:
        return to_wide_metrics(lines, {key: key for key in wide_keys})
    return to_long_metrics(lines, "report_type", "item_no")


def ratio_panel(
    spark: SparkSession, data_dir: str, keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per company and year with the screen's thirteen ratio inputs.

    ``keys`` maps column names to metric keys, overriding or extending the defaults.
    """
    keys = {**RATIO_INPUTS, **(keys or {})}
    return ratio_inputs(Inputs(spark, data_dir).ratio_lines(keys.values()), keys)


def statement_panel(
    spark: SparkSession,
    data_dir: str,
    keys: Mapping[str, str] | None = None,
    titles_dir: str | None = None,
) -> DataFrame:
    """Return one row per company and year with its currency and the six statement inputs.

    ``keys`` maps column names to metric keys, overriding or extending the defaults. Set
    ``titles_dir`` to the ``out_dir`` of ``title_harmonisation`` to map synonymous titles to the
    same column.
    """
    keys = {**STATEMENT_INPUTS, **(keys or {})}
    titles = Workspace(spark, titles_dir).load("titles") if titles_dir else None
    return statement_inputs(
        Inputs(spark, data_dir).statement_lines(keys.values(), titles), keys
    )


def filed_statement_panel(
    spark: SparkSession, data_dir: str, titles_dir: str | None = None
) -> DataFrame:
    """Return the six statement inputs from each company's latest filing, using canonical titles.

    Titles are mapped as in ``filed_title_meanings``, or with the groups that
    ``title_harmonisation`` saved in ``titles_dir``. Filings have no unit records, so a filing is
    considered complete once it has a balance sheet, and the result has no currency column.
    """
    inputs = Inputs(spark, data_dir)
    filed_facts = inputs.table("filed_facts")
    if titles_dir:
        titles = Workspace(spark, titles_dir).load("titles")
    else:
        titles = materialize(
            match_titles_by_amount(filed_facts, inputs.table("statement_facts"))
        )
    facts = apply_canonical_titles(filed_facts, titles)
    units = filed_facts.filter("report_type = 'bs'").selectExpr(
        *DOWNLOAD_KEY, "string(NULL) AS currency"
    )
    lines = statement_lines(facts, units, STATEMENT_INPUTS.values())
    return statement_inputs(lines).drop("currency")


def combined_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ratio_keys: Mapping[str, str] | None = None,
    statement_keys: Mapping[str, str] | None = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Merge ratios, statements and price labels into the zero-filled panel used by the screen.

    Writes ``panel``. ``ratio_keys`` and ``statement_keys`` map additional columns to metric keys.
    """
    inputs = Inputs(spark, data_dir)
    panel = build_panel(*inputs.panel_sources(as_of_year), ratio_keys, statement_keys)
    return Workspace(spark, out_dir).save("panel", panel)


def combined_metrics(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Merge all ratios, statement items and price labels into a long-format research panel."""
    return combine_metrics(*Inputs(spark, data_dir).panel_sources(as_of_year))


def duplicate_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratio columns that duplicate a later column for every company and year."""
    return find_duplicate_columns(materialize(Inputs(spark, data_dir).ratio_lines()))


def ratio_columns_pruned(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    group_columns: int = COLUMNS_PER_GROUP,
) -> DataFrame:
    """Deduplicate the full ratio panel's columns, keeping the last of each set of duplicates.

    Returns long format. Writes ``pruned_ratio_panel`` in wide format, with one column per remaining
    metric, split into groups of ``group_columns`` columns that share the panel key.
    """
    lines = drop_duplicate_columns(materialize(Inputs(spark, data_dir).ratio_lines()))
    panel = Workspace(spark, out_dir).wide("pruned_ratio_panel")
    panel.replace(metric_cells(lines), WIDE_KEY, group_columns)
    return to_long_metrics(lines.filter("metric_key IS NOT NULL"))


def statement_columns_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's statement panel, dropping items with an earlier item's values."""
    return to_long_metrics(
        drop_duplicate_items(Inputs(spark, data_dir).statement_lines())
    )


def statement_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item's root, depth and full path, to disambiguate identical titles."""
    return item_paths(
        get_latest_items(Inputs(spark, data_dir).table("statement_facts"))
    )


def statement_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up leaf items into subtotals and reconcile them with the reported amounts."""
    return subtotal_checks(
        get_latest_items(Inputs(spark, data_dir).table("statement_facts"))
    )
