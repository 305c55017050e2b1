"""Build the annual panel of screen inputs, with one row per company and fiscal year.

The panel combines the keyed lines from :mod:`factorpanel.operators.metrics` with the price labels
from :mod:`factorpanel.operators.prices`.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.functions.names import PRICE_SOURCE, column_named
from factorpanel.functions.numbers import zero_filled
from factorpanel.operators.keyed import require_unique, union_all
from factorpanel.operators.metrics import (
    to_long_metrics,
    ratio_lines,
    statement_lines,
    to_wide_metrics,
)
from factorpanel.sources.tables import PANEL_KEY

# Screen input columns mapped to their metric keys in the ratio export.
RATIO_INPUTS = {
    "bvps": "BOOKVALUEPERSHARE*1",
    "st_debt": "SHORT-TERMDEBT1",
    "lt_debt": "LONG-TERMDEBT1",
    "eps": "EARNINGSPERSHARE1",
    "current_liabilities": "TOTALCURRENTLIABILITIES1",
    "roa": "RETURNONASSETS%1",
    "ocf": "OPERATINGCASHFLOWMIL1",
    "net_income": "NETINCOMEMIL1",
    "current_ratio": "CURRENTRATIO1",
    "shares_mil": "SHARESMIL1",
    "gross_margin": "GROSSMARGIN%1",
    "asset_turnover": "ASSETTURNOVER1",
    "roic": "RETURNONINVESTEDCAPITAL%1",
}

# Screen input columns mapped to their metric keys in the statements.
STATEMENT_INPUTS = {
    "shares_basic": "BASIC_NOS2",
    "cash": "CASHANDCASHEQUIVALENTS2",
    "ebitda": "EBITDA2",
    "revenue": "REVENUE2",
    "opex": "OPERATINGEXPENSES2",
    "assets": "ASSETS2",
}

# Price label columns mapped to their metric keys.
PRICE_METRICS = {
    "eoy_price": "EOY_PRICE" + PRICE_SOURCE,
    "winner_12m": "12MWINNER" + PRICE_SOURCE,
}


def ratio_inputs(
    lines: DataFrame,
    key_overrides: Mapping[str, str] | None = None,
    year_basis: str = "start",
) -> DataFrame:
    """Return the screen's ratio inputs. ``key_overrides`` remaps or adds metric columns."""
    wide_df = to_wide_metrics(
        lines, {**RATIO_INPUTS, **(key_overrides or {})}, year_basis
    )
    return wide_df.drop("period_end", "currency")


def statement_inputs(
    lines: DataFrame,
    key_overrides: Mapping[str, str] | None = None,
    year_basis: str = "start",
) -> DataFrame:
    """Return the screen's statement inputs, including period and currency.

    ``key_overrides`` remaps or adds metric columns.
    """
    return to_wide_metrics(
        lines, {**STATEMENT_INPUTS, **(key_overrides or {})}, year_basis
    )


def _get_company_labels(labels: DataFrame) -> DataFrame:
    """Return price labels by panel key, using each company's first symbol in sort order."""
    symbol_rank = F.rank().over(Window.partitionBy("ticker").orderBy("symbol"))
    first_symbol_labels = labels.withColumn("place", symbol_rank).filter("place = 1")
    return first_symbol_labels.selectExpr(
        "ticker", "year AS fiscal_year", *PRICE_METRICS
    )


def _collect_year_map(columns: Iterable[str]) -> Column:
    """Aggregate a company's rows into a map keyed by fiscal year, failing on duplicate years."""
    values = F.struct(*map(column_named, columns))
    return F.map_from_entries(F.collect_list(F.struct("fiscal_year", values)))


def combine_panel(
    ratios: DataFrame, statements: DataFrame, labels: DataFrame
) -> DataFrame:
    """Join ratio inputs, statement inputs and price labels, filling missing values with 0.

    ``ratios`` determines the output rows. Columns present in both inputs are taken from
    ``statements``. A company's statement currency applies to all its years, and amounts are not
    converted. The job fails if the inputs would produce duplicate rows for a company and year.
    """
    statement_measures = statements.drop(*PANEL_KEY, "period_end", "currency").columns
    ratios = ratios.drop(*statement_measures)
    # All three inputs are already partitioned by company, so the aggregations and joins don't shuffle.
    statement_maps = statements.groupBy("ticker").agg(
        F.max("currency").alias("currency"),
        _collect_year_map(statement_measures).alias("_statements"),
    )
    label_maps = (
        _get_company_labels(labels)
        .groupBy("ticker")
        .agg(_collect_year_map(PRICE_METRICS).alias("_labels"))
    )
    statement, label = (
        F.col(map_col)[F.col("fiscal_year")] for map_col in ("_statements", "_labels")
    )
    measures = {
        **{name: column_named(name) for name in ratios.drop(*PANEL_KEY).columns},
        **{name: statement[name] for name in statement_measures},
        "eoy_price": label["eoy_price"],
    }
    joined = ratios.join(statement_maps, "ticker", "left").join(
        label_maps, "ticker", "left"
    )
    panel = joined.select(
        *PANEL_KEY,
        "currency",
        *[zero_filled(value).alias(name) for name, value in measures.items()],
        F.coalesce(label["winner_12m"], F.lit(0)).alias("winner_12m"),
    )
    return require_unique(panel, PANEL_KEY)


def build_panel(
    ratio_facts: DataFrame,
    statement_facts: DataFrame,
    units: DataFrame,
    labels: DataFrame,
    ratio_keys: Mapping[str, str] | None = None,
    statement_keys: Mapping[str, str] | None = None,
    year_basis: str = "start",
) -> DataFrame:
    """Build the panel from facts with :func:`combine_panel`, shuffling only the required lines."""
    ratio_keys = {**RATIO_INPUTS, **(ratio_keys or {})}
    statement_keys = {**STATEMENT_INPUTS, **(statement_keys or {})}
    statement_items = statement_lines(statement_facts, units, statement_keys.values())
    return combine_panel(
        ratio_inputs(
            ratio_lines(ratio_facts, ratio_keys.values()), ratio_keys, year_basis
        ),
        statement_inputs(statement_items, statement_keys, year_basis),
        labels,
    )


def reprice_panel(panel: DataFrame, members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the panel rows for ``members``, with the price labels of each member's ``symbol``."""
    yearly_labels = labels.withColumnRenamed("year", "fiscal_year")
    member_panel = members.join(panel.drop(*PRICE_METRICS), "ticker")
    filled_cols = {
        "eoy_price": zero_filled("eoy_price"),
        "winner_12m": F.zeroifnull("winner_12m"),
    }
    return member_panel.join(yearly_labels, [*PANEL_KEY, "symbol"], "left").withColumns(
        filled_cols
    )


def combine_metrics(
    ratio_facts: DataFrame,
    statement_facts: DataFrame,
    units: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Build the panel in long format, with every metric from all three sources.

    As in :func:`combine_panel`, the ratios determine which years are included. Null amounts are
    dropped, so a company gets no rows for metrics that only other companies report.
    """
    prices = _get_company_labels(labels).withColumnsRenamed(PRICE_METRICS)
    all_metrics = union_all(
        [
            to_long_metrics(ratio_lines(ratio_facts)).withColumn(
                "is_ratio", F.lit(True)
            ),
            to_long_metrics(statement_lines(statement_facts, units)),
            prices.unpivot(PANEL_KEY, None, "metric_key", "amount"),
        ]
    )
    return (
        all_metrics.withColumn(
            "in_panel", F.bool_or("is_ratio").over(Window.partitionBy(*PANEL_KEY))
        )
        .filter("in_panel AND amount IS NOT NULL")
        .select(*PANEL_KEY, "metric_key", "amount")
    )
