-- The filled cells of the section tables.
SELECT * EXCLUDE (fetched_at) FROM ${stored_ratio_cells} WHERE amount IS NOT NULL
