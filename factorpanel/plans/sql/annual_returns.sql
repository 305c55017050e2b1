-- Eleven years per symbol, with prices carried over gaps.
WITH carried AS (
    SELECT symbol, year, coalesce(priced_days, 0) AS priced_days, eoy_price,
           last_value(eoy_price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY year)
               AS carried_price
    FROM (SELECT symbol, unnest(range(2014, 2025))::INT AS year FROM prices GROUP BY symbol)
    LEFT JOIN ${stream_year_end_prices} USING (symbol, year)
), returns AS (
    SELECT *, carried_price / nullif(lag(carried_price) OVER by_year, 0) - 1 AS annual_return
    FROM carried
    WINDOW by_year AS (PARTITION BY symbol ORDER BY year)
)
SELECT *, max(annual_return) FILTER (symbol = '^GDAXI') OVER (PARTITION BY year) AS benchmark_return
FROM returns
