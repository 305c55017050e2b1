-- Each company's latest units.
SELECT ticker, arg_max(fiscal_year_end, fetched_at) AS fiscal_year_end,
       arg_max(currency, fetched_at) AS currency
FROM statement_units
GROUP BY ticker
