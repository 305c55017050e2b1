-- The finite close that was fetched last, per symbol and day.
SELECT symbol, trade_date, arg_max(adj_close, fetched_at) AS price, max(fetched_at) AS fetched_at
FROM prices
WHERE isfinite(adj_close)
GROUP BY symbol, trade_date
