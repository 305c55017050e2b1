"""Stock screen: valuation metrics, a nine-signal financial strength score and two ranking keys.

The signals resemble the F-score of Piotroski (2000), "Value Investing: The Use of Historical
Financial Statement Information". Every function takes a panel with one row per company and
fiscal year, so each window partition is bounded by the company's history. Null inputs are
treated as 0 in every formula, but the input columns themselves are not modified.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from factorpanel.functions.numbers import (
    flag,
    relative_change,
    positive_or_null,
    zero_filled,
)
from factorpanel.operators.panel import RATIO_INPUTS, STATEMENT_INPUTS
from factorpanel.sources.tables import PANEL_KEY

INPUTS = (*STATEMENT_INPUTS, *RATIO_INPUTS, "eoy_price")
SIGNAL_INPUTS = (
    "roa",
    "ocf",
    "net_income",
    "lt_debt",
    "current_ratio",
    "shares_mil",
    "gross_margin",
    "asset_turnover",
)

VALUATION_RATIOS = ("book_to_market", "ebitda_yield", "ebit_yield", "eps_yield", "roce")
VALUATIONS = (
    "book_value",
    "enterprise_value",
    "book_to_market",
    "ebitda_yield",
    "ebit",
    "ebit_yield",
    "eps_yield",
    "roce",
)
SIGNALS = (
    "sig_roa_positive",
    "sig_ocf_positive",
    "sig_roa_up",
    "sig_accruals",
    "sig_debt_down",
    "sig_liquidity_up",
    "sig_no_dilution",
    "sig_margin_up",
    "sig_turnover_up",
)
RANKING_KEYS = ("quality_key", "value_quality_key")
DERIVED = (*VALUATIONS, *SIGNALS, "p_score", *RANKING_KEYS)


def company_year_window(*within: str) -> WindowSpec:
    """Return a window partitioned by ticker and the ``within`` columns, ordered by fiscal year."""
    return Window.partitionBy("ticker", *within).orderBy("fiscal_year")


def _require_inputs(panel: DataFrame, input_cols: Sequence[str]) -> None:
    panel_cols = set(panel.columns)
    if missing_cols := [
        name for name in (*PANEL_KEY, *input_cols) if name not in panel_cols
    ]:
        raise ValueError(f"the panel lacks the columns {', '.join(missing_cols)}")


def with_valuations(panel: DataFrame) -> DataFrame:
    """Add the :data:`VALUATIONS` columns.

    Enterprise value is 0 if the share count or price is null or zero. Division by zero returns
    null, except that ``ebitda_yield`` falls back to 0 when EBITDA is positive.
    """
    _require_inputs(panel, INPUTS)
    shares, price, ebitda = map(zero_filled, ["shares_basic", "eoy_price", "ebitda"])
    raw_ev = (
        shares * price
        + zero_filled("st_debt")
        + zero_filled("lt_debt")
        - zero_filled("cash")
    )
    amounts = {
        "book_value": shares * zero_filled("bvps"),
        "enterprise_value": F.when((shares == 0) | (price == 0), 0.0).otherwise(raw_ev),
        "ebit": zero_filled("revenue") - zero_filled("opex"),
    }
    capital_employed = zero_filled("assets") - zero_filled("current_liabilities")
    ebitda_yield = F.try_divide(ebitda, "enterprise_value")
    ratios = {
        "book_to_market": F.try_divide("book_value", "enterprise_value"),
        "ebitda_yield": F.coalesce(ebitda_yield, F.when(ebitda > 0, 0.0)),
        "ebit_yield": F.try_divide("ebit", "enterprise_value"),
        "eps_yield": F.try_divide(zero_filled("eps"), price),
        "roce": F.try_divide(ebitda, capital_employed),
    }
    return panel.withColumns(amounts).withColumns(ratios)


def build_signal_conditions(
    value_of: Callable[[str], Column] = zero_filled, within: Sequence[str] = ()
) -> dict[str, Column]:
    """Build the boolean condition for each of the :data:`SIGNALS`; null if an operand is null.

    ``value_of`` maps an input name to a column. Prior values come from the company's most recent
    earlier fiscal year, even if the years are not consecutive.
    """
    current = {name: value_of(name) for name in SIGNAL_INPUTS}
    window = company_year_window(*within)
    previous = {name: F.lag(value).over(window) for name, value in current.items()}
    return {
        "sig_roa_positive": current["roa"] > 0,
        "sig_ocf_positive": current["ocf"] > 0,
        "sig_roa_up": current["roa"] > previous["roa"],
        "sig_accruals": current["ocf"] > current["net_income"],
        "sig_debt_down": current["lt_debt"] < previous["lt_debt"],
        "sig_liquidity_up": current["current_ratio"] > previous["current_ratio"],
        "sig_no_dilution": current["shares_mil"] <= previous["shares_mil"],
        "sig_margin_up": current["gross_margin"] > previous["gross_margin"],
        "sig_turnover_up": current["asset_turnover"] > previous["asset_turnover"],
    }


def with_score(panel: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the nine signals, each 0 or 1, and their sum ``p_score``.

    Signals that need a prior year are 0 in a company's first year, so that year scores at most 3.
    """
    _require_inputs(panel, SIGNAL_INPUTS)
    signals = {
        name: flag(cond)
        for name, cond in build_signal_conditions(within=within).items()
    }
    return panel.withColumns(signals).withColumn("p_score", F.expr(" + ".join(SIGNALS)))


def signal_bitmask() -> Column:
    """Encode a row's signals as a bitmask, where bit ``n`` is signal ``n`` of :data:`SIGNALS`."""
    return sum(F.shiftleft(signal, bit) for bit, signal in enumerate(SIGNALS))


def screen_panel(panel: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add all :data:`DERIVED` columns without filtering any rows.

    If a company appears in several markets, ``within`` names the columns that identify the market.
    """
    roic = zero_filled("roic")
    score = F.col("p_score")
    keys = {
        "quality_key": score * roic,
        "value_quality_key": F.col("ebitda_yield") * roic * score,
    }
    return with_score(with_valuations(panel), within).withColumns(keys)


def with_next_year_outcomes(panel: DataFrame) -> DataFrame:
    """Add the next fiscal year's outcomes, or null if the panel has no row for that year.

    ``outcome`` is the next year's ``winner_12m`` and ``next_price`` is its year-end price.
    ``forward_return`` is the return between the two year-end prices, if both are positive.
    """
    window = company_year_window()
    price = positive_or_null("eoy_price")
    winner = F.col("winner_12m")
    has_next_year = F.lead("fiscal_year").over(window) - 1 == F.col("fiscal_year")
    lead_cols = {
        "outcome": F.when(
            has_next_year, F.lead(F.when(winner.isin(0, 1), winner)).over(window)
        ),
        "next_price": F.when(has_next_year, F.lead(price).over(window)),
    }
    return panel.withColumns(lead_cols).withColumn(
        "forward_return", relative_change("next_price", price)
    )


def filter_positive_enterprise_value(screen: DataFrame) -> DataFrame:
    """Keep rows with a positive enterprise value, since only their yields are comparable."""
    return screen.filter("enterprise_value > 0")


def factor_values(
    screen: DataFrame, factors: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Unpivot ``factors`` to one ``factor, value`` row per company-year and factor.

    Drops null values and company-years without a positive enterprise value.
    """
    unpivoted = filter_positive_enterprise_value(screen).unpivot(
        [*PANEL_KEY, *extra_cols], list(factors), "factor", "value"
    )
    return unpivoted.filter("value IS NOT NULL")
