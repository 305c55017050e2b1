-- The distinct ids and symbols of the listed companies.
SELECT DISTINCT ticker, symbol FROM ${universe_from_files} WHERE ticker IS NOT NULL
