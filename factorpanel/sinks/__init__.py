"""Output sinks: Parquet tables, the fundamentals stores and SQL databases."""
