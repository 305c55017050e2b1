-- Counts of each kind of day per symbol.
WITH days AS (
    SELECT symbol, trade_date, count(*) AS raw_rows,
           arg_max(adj_close, fetched_at) FILTER (isfinite(adj_close)) AS price,
           count(DISTINCT adj_close) FILTER (isfinite(adj_close)) AS closes
    FROM prices
    GROUP BY ALL
), paired AS (
    SELECT *, lag(price) OVER (PARTITION BY symbol, price > 0 ORDER BY trade_date) AS previous
    FROM days
)
SELECT symbol, sum(raw_rows)::BIGINT AS raw_rows, count(price) AS priced_days,
       count(*) - count(price) AS empty_days, count(*) FILTER (closes > 1) AS revised_days,
       count(*) FILTER (price <= 0) AS nonpositive_days,
       count(*) FILTER (price > 0 AND (price > 10 * previous OR previous > 10 * price))
           AS jump_days,
       min(trade_date) FILTER (closes > 0) AS first_date,
       max(trade_date) FILTER (closes > 0) AS last_date
FROM paired
GROUP BY symbol
