"""The price store: one closing price per symbol and trade date."""

from pyspark.sql import DataFrame

from factorpanel.operators.keyed import get_latest_records
from factorpanel.operators.prices import day_prices
from factorpanel.runtime import stage_as_parquet
from factorpanel.sinks.workspace import Workspace

SYMBOL_DATE_KEY = ["symbol", "trade_date"]
# Keep the most recently fetched close, breaking ties by highest sheet_id. Historical rows have
# a null sheet_id, so any sheet takes precedence over them in a tie.
RECENCY_COLUMNS = ["fetched_at", "sheet_id"]


class PriceStore:
    """Closing prices with an ``origin``: kept from history, or replaced or inserted by a sheet."""

    def __init__(self, out: Workspace):
        self.table = out.keyed("day_prices", SYMBOL_DATE_KEY, RECENCY_COLUMNS)

    def load_history(self, prices: DataFrame) -> None:
        """Reduce raw closes to daily prices and upsert them."""
        history = day_prices(prices).withColumnRenamed("price", "adj_close")
        history = history.selectExpr(
            "*", "bigint(NULL) AS sheet_id", "'kept' AS origin"
        )
        is_initial_load = not self.table.exists()
        # Sort by date so that year-end queries can skip the other Parquet pages.
        history = self.table.upsert(history.sortWithinPartitions("trade_date"))
        if not is_initial_load:
            # Mark sheet-inserted rows as replaced if history has since arrived for the same key.
            sheet_inserts = self.table.read().filter("origin = 'inserted'")
            matched_inserts = sheet_inserts.join(history, SYMBOL_DATE_KEY, "left_semi")
            self.table.upsert(matched_inserts.replace("inserted", "replaced", "origin"))

    def merge_sheets(self, closes: DataFrame) -> None:
        """Upsert closes from price sheets. Dates missing from the sheets are left unchanged."""
        updates = stage_as_parquet(
            get_latest_records(closes, SYMBOL_DATE_KEY, RECENCY_COLUMNS)
        )
        # Semi-join on the incoming keys first to avoid shuffling the whole store.
        history_matches = (
            self.table.read()
            .join(updates, SYMBOL_DATE_KEY, "left_semi")
            .filter("origin <> 'inserted'")
            .selectExpr(*SYMBOL_DATE_KEY, "'replaced' AS origin")
        )
        self.table.upsert(
            updates.join(history_matches, SYMBOL_DATE_KEY, "left").fillna(
                "inserted", ["origin"]
            )
        )
