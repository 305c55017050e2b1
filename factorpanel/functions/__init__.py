"""Column expressions for numbers, names, periods and raw text."""
