"""Unpivot fetched date-by-symbol price matrices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.functions.numbers import is_finite


def unpivot_price_sheets(sheets: DataFrame) -> DataFrame:
    """Return ``sheet_id, fetched_at, symbol, trade_date, adj_close`` for each valid close.

    Entries without a symbol, a date or a finite close are dropped. If a sheet has duplicate
    symbols or dates, the first valid entry is kept.
    """
    entries = (
        sheets.select("*", F.posexplode("quotes").alias("quote_no", "quote"))
        .select("*", F.posexplode("quote.closes").alias("symbol_no", "adj_close"))
        .selectExpr(
            "sheet_id",
            "fetched_at",
            "get(symbols, symbol_no) AS symbol",
            "quote.trade_date",
            "adj_close",
            "bigint(quote_no) * size(symbols) + symbol_no AS entry_no",
        )
    )
    return (
        entries.filter("symbol IS NOT NULL AND trade_date IS NOT NULL")
        .filter(is_finite("adj_close"))
        .groupBy("sheet_id", "fetched_at", "symbol", "trade_date")
        .agg(F.min_by("adj_close", "entry_no").alias("adj_close"))
    )
