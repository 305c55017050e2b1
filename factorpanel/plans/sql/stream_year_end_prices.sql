-- The mean day price of 25 to 31 December, for all years.
SELECT symbol, year(month_end)::INT AS year, priced_days, price AS eoy_price
FROM ${month_end_prices}
WHERE month(month_end) = 12
