-- The mean day price over the last seven days of each month.
SELECT symbol, last_day(trade_date) AS month_end, count(*)::INT AS priced_days,
       avg(price ORDER BY trade_date) AS price
FROM ${day_prices}
WHERE trade_date > last_day(trade_date) - 7
GROUP BY symbol, month_end
