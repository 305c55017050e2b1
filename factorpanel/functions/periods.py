"""Parse fiscal periods and assign them to calendar years."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_MONTH = r"\A(?!0000)\d{4}-(?:0[1-9]|1[0-2])\z"

# Offset from an annual period's last month to the month that determines its fiscal year.
YEAR_BASIS_MONTH_OFFSETS = {"start": -11, "end": 0}


def parse_month_end(text: Column) -> Column:
    """Parse YYYY-MM ``text`` into the last day of that month; null for any other format."""
    return F.when(text.rlike(_YEAR_MONTH), F.last_day(text.try_cast("date")))


def add_years_to_month_end(month_end: Column | str, years: Column) -> Column:
    """Return the last day of the same month, ``years`` years later."""
    return F.last_day(F.add_months(month_end, years * 12))


def fiscal_year(period_end: Column | str, basis: str = "start") -> Column:
    """Return the year in which an annual period starts or, with ``basis="end"``, ends.

    On the start basis, a year ending in September 2015 maps to 2014 and joins to the December 2014
    price, when its results were not yet known. The end basis avoids that look-ahead bias.
    """
    if basis not in YEAR_BASIS_MONTH_OFFSETS:
        raise ValueError(
            f"the year basis must be one of {list(YEAR_BASIS_MONTH_OFFSETS)}, not {basis!r}"
        )
    return F.year(F.add_months(period_end, YEAR_BASIS_MONTH_OFFSETS[basis]))
