"""Default settings shared by all jobs. Callers can override them."""

# Reference year for a run. It determines the priced years and the statement tables' year
# columns, so results never depend on the wall clock.
AS_OF_YEAR = 2025

# A stock is a winner in a year if its return exceeds the benchmark's by more than the margin.
BENCHMARK = "^GDAXI"
WINNER_MARGIN = 0.05

# Name prefix for all stored ratio, statement and unit tables.
TABLE_PREFIX = "fin_"

# Provider labels come from the data, and one bad download can add thousands. Wide tables store this
# many of the most frequent as Parquet columns; the rest go into one map column keyed by name.
WIDE_COLUMNS = 90
OTHER_COLUMNS = "other_columns"
