-- The rows of the three statement tables.
SELECT * EXCLUDE (fetched_at) FROM ${stored_statement_rows}
