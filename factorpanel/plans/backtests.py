"""Backtest and portfolio construction jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.analytics import backtests, portfolios
from factorpanel.analytics.picks import SOUND_SCORE
from factorpanel.defaults import AS_OF_YEAR, BENCHMARK
from factorpanel.operators.prices import (
    benchmark_returns,
    priced_years,
    year_end_closes,
    year_end_prices,
)
from factorpanel.operators.universe import select_primary_symbols
from factorpanel.plans.full_run import FullRun
from factorpanel.plans.inputs import Inputs
from factorpanel.sinks.workspace import Workspace


def score_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often companies with each score outperform the benchmark the next year."""
    return backtests.compute_hit_rates(Inputs(spark, data_dir).screen_with_outcomes())


def signal_combinations(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Compute next-year outperformance rates for individual signals and their combinations."""
    screen = Inputs(spark, data_dir).screen_with_outcomes()
    return backtests.compute_signal_set_hit_rates(screen, min_percent)


def decile_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort companies into deciles by each ranking key, and compute forward returns per decile."""
    return backtests.compute_decile_returns(
        Inputs(spark, data_dir).screen_with_outcomes()
    )


def factor_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly rank correlation of each valuation and score with forward returns."""
    return backtests.compute_rank_correlations(
        Inputs(spark, data_dir).screen_with_outcomes()
    )


def portfolio_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 30,
    as_of_year: int = AS_OF_YEAR,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Backtest each year's top-ranked companies, equally weighted, against the benchmark.

    Writes ``holdings``. The result ends at the last year with a complete forward year.
    """
    inputs = Inputs(spark, data_dir)
    years = priced_years(as_of_year)
    holdings = Workspace(spark, out_dir).save(
        "holdings",
        portfolios.select_yearly_holdings(inputs.screen_with_outcomes(), size),
    )
    year_ends = year_end_prices(year_end_closes(inputs.table("prices"), years))
    return portfolios.compute_equal_weight_performance(
        holdings.filter(F.col("fiscal_year") < years[-1]),
        benchmark_returns(year_ends, years, benchmark),
    )


def capped_portfolio_weights(
    spark: SparkSession, data_dir: str, least_score: int = SOUND_SCORE, cap: float = 3.0
) -> DataFrame:
    """Weight high-scoring companies by market value, capped at ``cap`` times the equal weight."""
    return portfolios.compute_capped_weights(
        Inputs(spark, data_dir).screen(), least_score, cap
    )


def buffered_portfolio(
    spark: SparkSession, data_dir: str, one_in: int = 10, buffer: int = 3
) -> DataFrame:
    """Rebalance a portfolio yearly, retaining holdings within a rank buffer to reduce turnover."""
    return portfolios.select_buffered_holdings(
        Inputs(spark, data_dir).screen(), one_in, buffer
    )


def score_basket_tracking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Track each score basket's daily value against the benchmark over the next year.

    Reuses the screen and universe that ``full_screen_run`` saved in ``out_dir`` without refreshing
    them, and builds them only if they are missing. Writes ``basket_values``.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    priced_screen = (
        FullRun(inputs, workspace, as_of_year).saved_screen().filter("eoy_price > 0")
    )
    constituents = priced_screen.join(
        select_primary_symbols(workspace.load("universe")), "ticker"
    )
    values = portfolios.compute_daily_basket_values(
        constituents, inputs.table("prices"), BENCHMARK
    )
    return workspace.save("basket_values", values)
