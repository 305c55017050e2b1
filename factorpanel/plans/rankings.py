"""Jobs that derive stock picks, rankings and market-wide statistics from the screen."""

from pyspark.sql import DataFrame, SparkSession

from factorpanel.analytics import distributions, picks, scores
from factorpanel.analytics.picks import SOUND_SCORE, STRONG_SCORE
from factorpanel.plans.inputs import Inputs


def top_picks(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Select each year's top companies by the product of yield, return on capital and score."""
    top_companies = picks.select_top_by_value_and_quality(
        Inputs(spark, data_dir).screen(), count
    )
    return top_companies.select(
        "fiscal_year", "place", "ticker", "p_score", "ebitda_yield", "value_quality_key"
    )


def quality_leaders(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Select top companies per currency and year by score times return on capital, keeping ties."""
    return picks.select_top_by_quality(Inputs(spark, data_dir).screen(), places)


def rank_sum_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies each year by earnings-yield rank plus return-on-capital rank."""
    return picks.rank_by_yield_and_return(Inputs(spark, data_dir).screen())


def cheap_strong_screen(
    spark: SparkSession, data_dir: str, least_score: int = STRONG_SCORE
) -> DataFrame:
    """Select high-scoring companies in each year's top book-to-market quintile."""
    return picks.select_strong_value_stocks(
        Inputs(spark, data_dir).screen(), least_score
    )


def peer_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute winsorised z-scores of valuations within each currency and year."""
    return distributions.compute_winsorised_zscores(Inputs(spark, data_dir).screen())


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise scores and valuations by currency, by year, by both and overall."""
    return distributions.summarise_market(Inputs(spark, data_dir).screen())


def clipped_factor_stats(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute each valuation's yearly range, sigma-clipping until no outliers remain."""
    return distributions.compute_sigma_clipped_ranges(
        Inputs(spark, data_dir).screen(), deviations
    )


def approx_factor_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly percentiles of valuations and ranking keys as screening thresholds."""
    return distributions.compute_percentile_breakpoints(
        Inputs(spark, data_dir).screen()
    )


def score_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions between financial strength scores."""
    return scores.count_score_transitions(Inputs(spark, data_dir).panel())


def strong_score_streaks(
    spark: SparkSession, data_dir: str, least_score: int = SOUND_SCORE
) -> DataFrame:
    """Find companies with a high score in several consecutive years."""
    return scores.find_score_streaks(Inputs(spark, data_dir).panel(), least_score)
