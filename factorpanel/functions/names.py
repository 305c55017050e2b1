"""Normalize provider labels into panel metric keys and storage names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency codes removed from labels, in this order, so metric keys match across markets.
CURRENCY_CODES = ("SEK", "EUR", "NOK", "USD", "DKK", "GBP")

# The last character of a metric key identifies the metric's source.
RATIO_SOURCE = "1"
STATEMENT_SOURCE = "2"
PRICE_SOURCE = "3"

# Symbols that are replaced with words in table and column names.
SYMBOL_REPLACEMENTS = {"/": "per", "&": "and", "%": "percent"}


def metric_key(
    label: Column | str, source: str, own_currency: str | None = None
) -> Column:
    """A label's currency-free key: the ratio ``Net Income SEK Mil`` is ``NETINCOMEMIL1``.

    ``own_currency`` names a column that holds one more code to take out.
    """
    for substring in (" ", *CURRENCY_CODES):
        label = F.replace(label, F.lit(substring))
    if own_currency:
        label = F.replace(label, own_currency)
    return F.concat(F.upper(label), F.lit(source))


def words(text: Column | str, word_pattern: str) -> Column:
    """Tokenize ``text`` into an array of lowercase words, applying :data:`SYMBOL_REPLACEMENTS`."""
    text = F.lower(text)
    for symbol, word in SYMBOL_REPLACEMENTS.items():
        text = F.replace(text, F.lit(symbol), F.lit(f" {word} "))
    return F.regexp_extract_all(text, F.lit(word_pattern), 0)


def storage_name(text: Column | str) -> Column:
    """Build a table or column name: ``Debt/Equity %`` becomes ``debt_per_equity_percent``."""
    return F.array_join(words(text, "[a-z0-9]+"), "_")


def column_named(name: str) -> Column:
    """Reference a column by its literal ``name``, quoted to allow dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
