"""Portfolio construction from the screen: holdings, weights and performance."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.analytics.picks import PEER_GROUP_KEYS, select_top_by_value_and_quality
from factorpanel.functions.aggregates import collect_sorted_structs
from factorpanel.functions.numbers import positive_or_null
from factorpanel.operators.keyed import with_group_aggregates
from factorpanel.operators.prices import day_prices, year_end_prices
from factorpanel.operators.ranking import (
    kth_smallest,
    group_fraction_size,
    with_positions,
    with_running_sum,
)
from factorpanel.operators.screen import (
    company_year_window,
    filter_positive_enterprise_value,
)
from factorpanel.runtime import collect_bounded, materialize
from factorpanel.sources.tables import PANEL_KEY


def select_yearly_holdings(screen: DataFrame, top_n: int) -> DataFrame:
    """Select each year's ``top_n`` positive-EV companies from a screen with forward returns."""
    held_last_year = F.equal_null(
        F.lag("fiscal_year").over(company_year_window()) + 1, "fiscal_year"
    )
    return select_top_by_value_and_quality(
        filter_positive_enterprise_value(screen), top_n
    ).select(
        *PANEL_KEY,
        "place",
        "value_quality_key",
        "forward_return",
        (~held_last_year).alias("is_new"),
    )


def compute_equal_weight_performance(
    holdings: DataFrame, benchmark_returns: DataFrame
) -> DataFrame:
    """Compute yearly returns and compounded wealth for ``holdings`` and the benchmark.

    Null returns are treated as 0.
    """
    benchmark = benchmark_returns.selectExpr(
        "year - 1 AS fiscal_year", "benchmark_return"
    )
    yearly_returns = (
        holdings.groupBy("fiscal_year")
        .agg(
            F.count("*").cast("int").alias("holdings"),
            F.count_if("is_new").cast("int").alias("new_holdings"),
            F.count_if(F.isnull("forward_return")).cast("int").alias("unpriced"),
            F.avg(F.zeroifnull("forward_return")).alias("portfolio_return"),
        )
        .join(benchmark, "fiscal_year", "left")
    )

    def compound_returns(return_col: str) -> Column:
        returns_to_date = F.slice("history", 1, F.col("year_no") + 1)[return_col]
        return F.aggregate(
            returns_to_date, F.lit(1.0), lambda acc, r: acc * (1 + F.zeroifnull(r))
        )

    return (
        yearly_returns.agg(
            collect_sorted_structs(*yearly_returns.columns).alias("history")
        )
        .select("history", F.posexplode("history").alias("year_no", "year"))
        .select(
            "year.*",
            compound_returns("portfolio_return").alias("wealth"),
            compound_returns("benchmark_return").alias("benchmark_wealth"),
        )
    )


def compute_capped_weights(screen: DataFrame, min_score: int, cap: float) -> DataFrame:
    """Compute market-value weights per currency and year, capped at ``cap`` times the equal weight.

    Excess weight is redistributed without iteration. For each constituent, assume all larger ones
    are capped: the remaining weight divided by the remaining market value gives a candidate
    scaling factor. The largest candidate is the one that makes the weights sum to 1.
    """
    if cap < 1:
        raise ValueError("weights capped below the equal weight cannot add up to 1")
    market_value = positive_or_null("shares_basic") * positive_or_null("eoy_price")
    constituents = (
        screen.filter(F.col("p_score") >= min_score)
        .select(*PANEL_KEY, "currency", market_value.alias("market_value"))
        .dropna()
    )
    running_totals = materialize(
        with_running_sum(
            constituents, PEER_GROUP_KEYS, ["market_value", "ticker"], "market_value"
        )
    )
    max_weight = cap / F.col("group_size")
    remaining_weight = 1 - (F.col("group_size") - F.col("position")) * max_weight
    scale = F.max(F.try_divide(remaining_weight, "running_sum"))
    return with_group_aggregates(
        running_totals, PEER_GROUP_KEYS, scale.alias("rate")
    ).select(
        *constituents.columns,
        F.least(max_weight, F.col("rate") * F.col("market_value")).alias("weight"),
    )


def select_buffered_holdings(
    screen: DataFrame, num_quantiles: int, buffer_multiple: int
) -> DataFrame:
    """Select the top ``1 / num_quantiles`` of companies each year, with a turnover buffer.

    Last year's holdings ranked within ``buffer_multiple`` times the portfolio size take priority,
    and other candidates fill the remaining slots. Membership therefore depends only on a company's
    own ranks and one cutoff per year. The cutoffs are computed in year order from a table with
    one row per company, which is never joined or shuffled again.
    """
    sort_keys = filter_positive_enterprise_value(screen).selectExpr(
        *PANEL_KEY, "-value_quality_key AS best_first"
    )
    candidates = (
        with_positions(sort_keys, ["fiscal_year"], ["best_first", "ticker"])
        .withColumn("size", group_fraction_size(1, num_quantiles))
        .filter(F.col("position") <= buffer_multiple * F.col("size"))
    )
    sizes = collect_bounded(
        candidates.filter("position = 1").select("fiscal_year", "size"), "years"
    )
    rank_by_year = F.map_from_entries(collect_sorted_structs("fiscal_year", "position"))
    company_ranks = materialize(
        candidates.groupBy("ticker").agg(rank_by_year.alias("places"))
    )

    cutoffs: list[dict[str, int]] = []
    for year, size in sorted(sizes):
        prev_held_since = _held_since(cutoffs, F.lit(year - 1))
        max_rank = buffer_multiple * size
        priorities = company_ranks.select(
            _selection_priority(year, prev_held_since, max_rank).alias("queue_no")
        )
        cutoff = kth_smallest(priorities, "queue_no", size, below=2 * max_rank + 1)
        cutoffs.append({"year": year, "last_place": max_rank, "cutoff": cutoff})

    return (
        company_ranks.select(
            "ticker", "places", F.explode("places").alias("fiscal_year", "place")
        )
        .withColumn("held_since", _held_since(cutoffs, F.col("fiscal_year")))
        .filter("held_since IS NOT NULL")
        .select("fiscal_year", "ticker", "place", "held_since")
    )


def _selection_priority(
    year: Column | int, held_since: Column, max_rank: Column | int
) -> Column:
    return F.col("places")[year] + F.when(held_since.isNull(), max_rank).otherwise(0)


def _held_since(cutoffs: list[dict[str, int]], year: Column) -> Column:
    """Return the start year of a company's holding period, or null if it is not held in ``year``.

    The cutoffs are folded from a single literal, so the query plan does not grow with the number
    of years.
    """
    schema = "array<struct<year int, last_place long, cutoff long>>"
    cutoff_array = F.from_json(F.lit(json.dumps(cutoffs)), schema)

    def make_state(state_year: Column, held_since: Column) -> Column:
        return F.struct(state_year.alias("year"), held_since.alias("since"))

    def update_state(acc: Column, entry: Column) -> Column:
        prev_held_since = F.when(acc.year == entry.year - 1, acc.since)
        is_held = (
            _selection_priority(entry.year, prev_held_since, entry.last_place)
            <= entry.cutoff
        )
        return make_state(
            entry.year, F.when(is_held, F.coalesce(prev_held_since, entry.year))
        )

    null_year = F.lit(None).cast("int")
    cutoffs_to_date = F.filter(cutoff_array, lambda entry: entry.year <= year)
    initial_state = make_state(null_year, null_year)
    return F.aggregate(
        cutoffs_to_date,
        initial_state,
        update_state,
        lambda acc: F.when(acc.year == year, acc.since),
    )


def compute_daily_basket_values(
    constituents: DataFrame, prices: DataFrame, benchmark: str
) -> DataFrame:
    """Value each score's basket on every benchmark trading day in the year after ``fiscal_year``.

    ``constituents`` must have a ``symbol`` and a positive ``eoy_price``, at which they are bought
    in equal weights. Missing prices are forward-filled. Constituents that share a symbol are
    pre-aggregated, so only one calendar year of rows is generated per symbol and basket.
    """
    daily_prices = (
        day_prices(prices)
        .filter("price > 0")
        .withColumn("fiscal_year", F.year("trade_date") - 1)
    )
    closes = daily_prices.groupBy("symbol", "fiscal_year").agg(
        collect_sorted_structs("trade_date", "price").alias("closes")
    )
    positions = constituents.groupBy(
        "symbol", "fiscal_year", "p_score", "eoy_price"
    ).count()
    entry_close = "array(struct(make_date(fiscal_year, 12, 31) AS trade_date, eoy_price AS price))"
    fill_end = "coalesce(get(closes, n + 1).trade_date - 1, make_date(fiscal_year + 1, 12, 31))"
    count = F.col("count")
    is_traded = F.col("trade_date") == F.col("close.trade_date")
    baskets = (
        positions.join(closes, ["symbol", "fiscal_year"], "left")
        .withColumn(
            "closes", F.expr(f"concat({entry_close}, coalesce(closes, array()))")
        )
        .selectExpr("*", "posexplode(closes) AS (n, close)")
        .selectExpr(
            "*", f"explode(sequence(close.trade_date, {fill_end})) AS trade_date"
        )
        .groupBy("p_score", "trade_date", "fiscal_year")
        .agg(
            F.sum(count).alias("holdings"),
            F.sum(F.when(is_traded, count).otherwise(0)).alias("traded"),
            F.expr("sum(count * (close.price / eoy_price)) / sum(count)").alias(
                "basket_value"
            ),
        )
    )

    is_benchmark = F.col("symbol") == benchmark
    base_prices = year_end_prices(prices.filter(is_benchmark)).withColumnRenamed(
        "year", "fiscal_year"
    )
    benchmark_value = (F.col("price") / positive_or_null("eoy_price")).alias(
        "benchmark_value"
    )
    daily_benchmark = (
        daily_prices.filter(is_benchmark)
        .join(base_prices, "fiscal_year", "left")
        .select("trade_date", "fiscal_year", benchmark_value)
    )
    joined = baskets.join(F.broadcast(daily_benchmark), ["trade_date", "fiscal_year"])
    return joined.select(*baskets.columns, "benchmark_value")
