"""Stock universe: the fundamentals id (``ticker``) and price ``symbol`` of each listed company.

The functions take rows from :mod:`factorpanel.sources.listings`. ``source_col`` is the column
that identifies a listing by file name or URL. The market is inferred from its value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.defaults import BENCHMARK
from factorpanel.functions.text import replace_literal
from factorpanel.operators.components import connected_components
from factorpanel.operators.keyed import join_null_safe, get_latest_records, union_all
from factorpanel.runtime import materialize
from factorpanel.sources.listings import FETCH_KEY, extract_page_rows

# Zero-based position of each field in a listing line.
FIELD_POSITIONS = {"code": 1, "currency": 2, "security_id": 3}

# Exchange suffixes of price symbols by trading currency; other currencies default to Stockholm.
EXCHANGE_SUFFIXES = {"SEK": ".ST", "EUR": ".HE", "NOK": ".OL", "DKK": ".CO"}

# Oslo listings have no security id, so it is derived by replacing the share code's prefix with
# the fundamentals provider's prefix.
OSLO_CODE_PREFIX = "OSE: "
OSLO_TICKER_PREFIX = "XOSL:"
# Other listings mark Norwegian share codes with this letter, which the price symbol omits.
NORWEGIAN_MARKER = "o"


def get_listing_field(name: str, fields: Column | str = "fields") -> Column:
    """Return a field named in :data:`FIELD_POSITIONS`, or null if the line is too short."""
    return F.get(fields, FIELD_POSITIONS[name])


def fundamentals_id(source_col: Column) -> Column:
    """Derive the fundamentals provider's company id from a listing line."""
    oslo_id = replace_literal(
        get_listing_field("code"), OSLO_CODE_PREFIX, OSLO_TICKER_PREFIX
    )
    return F.when(source_col.contains("oslo"), oslo_id).otherwise(
        get_listing_field("security_id")
    )


def price_symbol(source_col: Column) -> Column:
    """Build the price symbol from a listing line's share code and exchange suffix."""
    code = get_listing_field("code")
    oslo_symbol = F.concat(
        replace_literal(code, OSLO_CODE_PREFIX), F.lit(EXCHANGE_SUFFIXES["NOK"])
    )

    currency = F.when(source_col.contains("copenhagen"), "DKK").otherwise(
        get_listing_field("currency")
    )
    suffixes = [
        F.when(currency == name, suffix) for name, suffix in EXCHANGE_SUFFIXES.items()
    ]
    suffix = F.coalesce(*suffixes, F.lit(EXCHANGE_SUFFIXES["SEK"]))
    base_code = F.when(
        currency == "NOK", replace_literal(code, NORWEGIAN_MARKER)
    ).otherwise(code)
    symbol = F.concat(replace_literal(base_code, " ", "-"), suffix)
    return F.when(source_col.contains("oslo"), oslo_symbol).otherwise(symbol)


def _with_ids(df: DataFrame, source_col: str) -> DataFrame:
    source = F.col(source_col)
    return df.withColumns(
        {"ticker": fundamentals_id(source), "symbol": price_symbol(source)}
    )


def build_universe(
    df: DataFrame, source_col: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return the source column, ``row_no``, ``ticker`` and ``symbol`` for each valid line.

    Each listing's trailing row, which has null ``fields``, gets the benchmark symbol.
    """
    return (
        _with_ids(df, source_col)
        .filter("fields IS NULL OR (ticker IS NOT NULL AND symbol IS NOT NULL)")
        .select(
            source_col,
            "row_no",
            "ticker",
            F.coalesce("symbol", F.lit(benchmark)).alias("symbol"),
        )
    )


def find_invalid_lines(df: DataFrame, source_col: str) -> DataFrame:
    """Return lines missing a ticker or symbol, with their ``fields`` and rejection ``reason``."""
    reason = F.when(get_listing_field("code").isNull(), "no_share_code").otherwise(
        "no_security_id"
    )
    return (
        _with_ids(df, source_col)
        .filter("fields IS NOT NULL AND (ticker IS NULL OR symbol IS NULL)")
        .drop("ticker", "symbol")
        .withColumn("reason", reason)
    )


def build_file_listings(
    df: DataFrame, benchmark: str = BENCHMARK
) -> dict[str, DataFrame]:
    """Build ``universe`` from listing files, routing incomplete lines to ``listing_quarantine``."""
    return {
        "universe": build_universe(df, "file_name", benchmark),
        "listing_quarantine": find_invalid_lines(df, "file_name"),
    }


def build_page_listings(
    fetches: DataFrame, benchmark: str = BENCHMARK
) -> dict[str, DataFrame]:
    """Build ``universe`` from each page's latest fetch that contains a table.

    Incomplete lines and fetches without a table go to ``listing_quarantine``.
    """
    latest = extract_page_rows(
        get_latest_records(fetches.filter("lines IS NOT NULL"), ["url"])
    )
    failed = fetches.filter("lines IS NULL").select(
        *FETCH_KEY, F.lit("no_table").alias("reason")
    )
    return {
        "universe": build_universe(latest, "url", benchmark),
        "listing_quarantine": union_all([find_invalid_lines(latest, "url"), failed]),
    }


def listed_pairs(universe: DataFrame) -> DataFrame:
    """Return the distinct ``ticker, symbol`` pairs in a universe, excluding the benchmark."""
    return universe.filter("ticker IS NOT NULL").select("ticker", "symbol").distinct()


def select_primary_symbols(universe: DataFrame, *group_cols: str) -> DataFrame:
    """Select the minimum ``symbol`` per ``group_cols`` and ``ticker`` as the one used for pricing."""
    companies = universe.filter("ticker IS NOT NULL").groupBy(*group_cols, "ticker")
    return companies.agg(F.min("symbol").alias("symbol"))


def build_identity_groups(pairs: DataFrame) -> DataFrame:
    """Group tickers that share a symbol, directly or transitively.

    Returns each ticker with its group's minimum ticker, ticker count and symbol count.
    A ticker is linked only to the minimum ticker of each of its symbols, so the number of edges
    is linear rather than quadratic in the number of tickers that share a symbol.
    """
    min_tickers = pairs.groupBy("symbol").agg(F.min("ticker").alias("owner"))
    edges = materialize(
        join_null_safe(pairs, min_tickers, ["symbol"]).select("ticker", "owner")
    )
    members = (
        edges.groupBy("ticker")
        .agg(F.count_if(F.col("ticker") == F.col("owner")).alias("own_symbols"))
        .join(connected_components(edges).toDF("ticker", "component"), "ticker", "left")
        .withColumn("group_ticker", F.coalesce("component", "ticker"))
    )
    group_sizes = members.groupBy("group_ticker").agg(
        F.count("*").alias("group_tickers"), F.sum("own_symbols").alias("group_symbols")
    )
    return join_null_safe(
        members.select("ticker", "group_ticker"), group_sizes, ["group_ticker"]
    )
