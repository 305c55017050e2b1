"""Align each company's latest figures on currency-independent metric keys, in long or wide format.

Facts are first aggregated into *lines*: one row per ratio or statement item, with its years in a
small array. This deduplicates map-side, makes downstream shuffles and sorts several times smaller,
and computes the metric key once per line. A new label therefore adds rows without changing the
schema; lines are pivoted last, and only for the requested keys.

All windows here run after a company's older downloads are filtered out, so each window partition
is bounded by the size of one fetched document, however often the company was fetched.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.functions.aggregates import collect_sorted_structs
from factorpanel.functions.names import RATIO_SOURCE, STATEMENT_SOURCE, metric_key
from factorpanel.functions.numbers import finite
from factorpanel.functions.periods import fiscal_year
from factorpanel.operators.keyed import get_latest_records
from factorpanel.sources.tables import DOWNLOAD_KEY

# Report priority when metric keys collide. The first report also determines which years are kept.
REPORT_PRECEDENCE = ["bs", "cf", "is"]

# Identifier columns that precede the metric columns in a wide panel.
WIDE_KEY = ["ticker", "fiscal_year", "period_end", "currency"]

TITLE_KEY = ["report_type", "title"]

# Income statement titles that mean earnings per share on first occurrence and share counts after.
SHARE_TITLES = ["Basic", "Diluted"]
PER_SHARE_SUFFIX = "_eps"
SHARE_COUNT_SUFFIX = "_nos"


def collect_periods(facts: DataFrame, *line_cols: str) -> DataFrame:
    """Collect periods and finite amounts into ``figures`` per download and ``line_cols``."""
    figures = collect_sorted_structs("period_end", finite("amount").alias("amount"))
    return facts.groupBy(*DOWNLOAD_KEY, *line_cols).agg(figures.alias("figures"))


def ratio_key() -> Column:
    """Return the metric key for a ratio's ``row_label``, before duplicate keys are suffixed."""
    return metric_key("row_label", RATIO_SOURCE, own_currency="currency")


def _mask_unwanted_lines(
    facts: DataFrame, is_requested: Column, *columns: str
) -> DataFrame:
    """Null out unwanted lines' ``columns`` and amounts so they merge, keeping only the periods."""
    masked_cols = {
        name: F.when(F.col("is_wanted"), F.col(name)) for name in (*columns, "amount")
    }
    return facts.withColumn("is_wanted", is_requested).withColumns(masked_cols)


def _include_base_keys(keys: Iterable[str]) -> list[str]:
    return [variant for key in keys for variant in (key, re.sub(r"_\d+$", "", key))]


def ratio_lines(
    facts: DataFrame, metric_keys: Iterable[str] | None = None
) -> DataFrame:
    """Return the keyed lines from each company's latest ratio download.

    Only years present in the download's first section are kept. If ``metric_keys`` is given, all
    other lines are merged under a null key before the first shuffle.
    """
    if metric_keys is not None:
        facts = _mask_unwanted_lines(
            facts,
            ratio_key().isin(_include_base_keys(metric_keys)),
            "row_no",
            "row_label",
        )
    lines = collect_periods(facts, "currency", "section_no", "row_no", "row_label")
    first_section = F.min("section_no").over(Window.partitionBy("ticker"))
    keyed_lines = get_latest_records(lines, ["ticker"]).withColumns(
        {"metric_key": ratio_key(), "sets_years": F.col("section_no") == first_section}
    )
    return _align_lines(keyed_lines, ["section_no", "row_no"])


def apply_canonical_titles(facts: DataFrame, titles: DataFrame) -> DataFrame:
    """Replace each statement title with its ``canonical_title`` from ``titles``, if it has one."""
    title_mapping = (
        titles.filter("title <> canonical_title")
        .select(*TITLE_KEY, "canonical_title")
        .distinct()
    )
    joined = facts.join(title_mapping, TITLE_KEY, "left")
    return joined.withColumn("title", F.coalesce("canonical_title", "title")).select(
        facts.columns
    )


def statement_lines(
    facts: DataFrame, units: DataFrame, metric_keys: Iterable[str] | None = None
) -> DataFrame:
    """Return the keyed lines from each company's latest completed statement download.

    Only years present in the balance sheet are kept. ``report_no`` and ``share_title_no`` are
    1-based indexes into :data:`REPORT_PRECEDENCE` and :data:`SHARE_TITLES`; the latter is 0 for
    other items. See :func:`ratio_lines` for ``metric_keys``.
    """
    if metric_keys is not None:
        is_requested = metric_key("title", STATEMENT_SOURCE).isin(
            _include_base_keys(metric_keys)
        )
        facts = _mask_unwanted_lines(
            facts, is_requested | F.col("title").isin(SHARE_TITLES), "item_no", "title"
        )
    completed = collect_periods(facts, "report_type", "item_no", "title").join(
        units.select(*DOWNLOAD_KEY, "currency").dropDuplicates(DOWNLOAD_KEY),
        DOWNLOAD_KEY,
    )
    report_type = F.col("report_type")
    share_title_no = F.array_position(F.lit(SHARE_TITLES), F.col("title"))
    items = get_latest_records(completed, ["ticker"]).withColumns(
        {
            "report_no": F.array_position(F.lit(REPORT_PRECEDENCE), report_type),
            "share_title_no": F.when(report_type == "is", share_title_no).otherwise(0),
            "sets_years": report_type == REPORT_PRECEDENCE[0],
        }
    )
    keyed_lines = (
        items.filter("report_no > 0")
        .withColumn("title", _title_with_share_suffix())
        .withColumn("metric_key", metric_key("title", STATEMENT_SOURCE))
    )
    return _align_lines(keyed_lines, ["report_no", "item_no"])


def _title_with_share_suffix() -> Column:
    """An item's title, telling earnings per share from the share counts that are titled alike."""
    title_window = Window.partitionBy("ticker", "share_title_no")
    return F.concat(
        "title",
        F.when(F.col("share_title_no") == 0, "")
        .when(F.col("item_no") == F.min("item_no").over(title_window), PER_SHARE_SUFFIX)
        .otherwise(SHARE_COUNT_SUFFIX),
    )


def _align_lines(lines: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Filter ``figures`` to the ``periods`` of the ``sets_years`` lines and suffix duplicate keys.

    When lines share a key, the first keeps it even if it has no amount, and later ones get
    ``_2``, ``_3`` and so on.
    """
    reference_periods = F.when(F.col("sets_years"), F.col("figures.period_end"))
    period_lists = F.collect_set(reference_periods).over(Window.partitionBy("ticker"))
    occurrence = F.row_number().over(
        Window.partitionBy("ticker", "metric_key").orderBy(*order_cols)
    )
    aligned_figures = F.filter(
        "figures", lambda figure: F.array_contains("periods", figure.period_end)
    )
    return (
        lines.withColumn("periods", F.array_distinct(F.flatten(period_lists)))
        .withColumns({"occurrence": occurrence, "figures": aligned_figures})
        .withColumn(
            "metric_key",
            F.expr("metric_key || if(occurrence = 1, '', '_' || occurrence)"),
        )
        .filter("size(figures) > 0")
        .drop("sets_years", "occurrence")
    )


def to_long_metrics(
    lines: DataFrame, *extra_cols: str, year_basis: str = "start"
) -> DataFrame:
    """Explode figures into ``ticker, fiscal_year, metric_key``, ``extra_cols`` and ``amount``."""
    year = fiscal_year("period_end", year_basis).alias("fiscal_year")
    exploded = lines.select("*", F.inline("figures"))
    return exploded.select("ticker", year, "metric_key", *extra_cols, "amount")


def metric_cells(lines: DataFrame) -> DataFrame:
    """Return one row per figure with :data:`WIDE_KEY`, ``name`` (the metric key) and ``value``."""
    exploded = lines.select("*", F.inline("figures"))
    with_year = exploded.withColumn("fiscal_year", fiscal_year("period_end"))
    return with_year.selectExpr(*WIDE_KEY, "metric_key AS name", "amount AS value")


def to_wide_metrics(
    lines: DataFrame, column_mapping: Mapping[str, str], year_basis: str = "start"
) -> DataFrame:
    """Pivot lines to ``ticker, fiscal_year, period_end, currency`` plus the mapped metric columns.

    ``column_mapping`` maps column names to metric keys. Metrics that a company lacks are null.
    """
    series = F.struct("metric_key", F.map_from_entries("figures"))
    is_requested = F.col("metric_key").isin(list(column_mapping.values()))
    requested_series = F.collect_list(F.when(is_requested, series))
    company_periods = (
        lines.groupBy("ticker", "currency", "periods")
        .agg(F.map_from_entries(requested_series).alias("amounts"))
        .withColumn("period_end", F.explode("periods"))
    )
    amounts = F.col("amounts")
    period_end = F.col("period_end")
    metric_cols = [
        amounts[key][period_end].alias(column) for column, key in column_mapping.items()
    ]
    return company_periods.select(
        "ticker",
        fiscal_year(period_end, year_basis).alias("fiscal_year"),
        "period_end",
        "currency",
        *metric_cols,
    )
