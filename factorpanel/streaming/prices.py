"""Streaming jobs over closing prices, which may include duplicates and corrections."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.defaults import AS_OF_YEAR, BENCHMARK, WINNER_MARGIN
from factorpanel.operators.prices import (
    current_prices,
    label_year_ends,
    priced_years,
    year_end_closes,
    year_end_prices,
)
from factorpanel.runtime import stage_as_parquet
from factorpanel.sinks.table import merge_layers
from factorpanel.sinks.workspace import Workspace
from factorpanel.streaming.live import (
    StreamingTable,
    sync_aggregate_to_table,
    start_foreach_batch,
)

SYMBOL_YEAR_KEY = ["symbol", "year"]


def start_year_end_prices_stream(
    prices: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingTable:
    """Maintain ``year_end_prices``. The state holds seven closing prices per symbol and year."""
    return sync_aggregate_to_table(
        year_end_prices(prices), SYMBOL_YEAR_KEY, workspace, "year_end_prices", interval
    )


def stream_price_labels(
    prices: DataFrame,
    pairs: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
    as_of_year: int = AS_OF_YEAR,
    benchmark: str = BENCHMARK,
    margin: float = WINNER_MARGIN,
) -> StreamingTable:
    """Maintain ``price_labels`` for the given ticker-symbol ``pairs``.

    A changed year-end price relabels that symbol, and a benchmark change relabels all symbols.
    Both cases reread only the stored year-end prices, never the daily closes. A close that leaves
    its year-end price unchanged, such as a duplicate, causes no write.
    """
    pairs = stage_as_parquet(pairs)
    updates = year_end_prices(year_end_closes(prices, priced_years(as_of_year)))
    year_ends = workspace.keyed("labelled_year_ends", SYMBOL_YEAR_KEY)
    labels = workspace.keyed("price_labels", ["ticker", "symbol"])
    compute_labels = partial(
        label_year_ends, as_of_year=as_of_year, benchmark=benchmark, margin=margin
    )
    is_benchmark = F.col("symbol") == benchmark

    def update_labels(batch_df: DataFrame) -> None:
        incoming = stage_as_parquet(batch_df)
        existing = year_ends.read(or_empty=updates.schema)
        # Semi-join on the incoming keys first to avoid shuffling the whole table.
        matched = existing.join(incoming, SYMBOL_YEAR_KEY, "left_semi")
        changed = stage_as_parquet(
            incoming.join(matched, [*SYMBOL_YEAR_KEY, "eoy_price"], "left_anti")
        )
        if changed.isEmpty():
            return
        merged = merge_layers([existing, changed], SYMBOL_YEAR_KEY, recency=[])
        if labels.exists() and changed.filter(is_benchmark).isEmpty():
            affected_prices = merged.join(changed, "symbol", "left_semi")
            affected_pairs = pairs.join(changed, "symbol", "left_semi")
            labels.upsert(
                compute_labels(
                    affected_prices.unionByName(merged.filter(is_benchmark)),
                    affected_pairs,
                )
            )
        else:
            labels.discard_superseded()
            labels.replace(compute_labels(merged, pairs))
        # Write the prices last so that a replayed batch still detects its changes.
        year_ends.upsert(changed)

    def read_labels() -> DataFrame:
        if labels.exists():
            return labels.read()
        return compute_labels(year_ends.read(or_empty=updates.schema), pairs)

    return StreamingTable(
        start_foreach_batch(
            updates, update_labels, workspace, "price_labels", interval
        ),
        read_labels,
    )


def stream_live_yields(
    prices: DataFrame,
    pairs: DataFrame,
    earnings: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain ``live_yields``: EPS divided by the latest price for each ticker-symbol pair."""
    pair_earnings = stage_as_parquet(pairs.join(earnings, "ticker", "left"))
    yields = (
        current_prices(prices)
        .join(pair_earnings, "symbol")
        .select("ticker", "symbol", "trade_date", "price", "eps")
        .withColumn("eps_yield", F.try_divide("eps", "price"))
    )
    return sync_aggregate_to_table(
        yields, ["ticker", "symbol"], workspace, "live_yields", interval
    )
