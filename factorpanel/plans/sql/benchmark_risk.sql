-- Volatility and beta over the days with both returns, and the deepest fall over all days.
WITH moves AS (
    SELECT symbol, trade_date, year(trade_date)::INT AS year,
           if(trade_date - lag(trade_date) OVER by_day <= 5, price / lag(price) OVER by_day - 1,
              NULL) AS own,
           1 - price / max(price) OVER (PARTITION BY symbol, year(trade_date) ORDER BY trade_date)
               AS fall
    FROM ${day_prices}
    WHERE price > 0
    WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, year, count(own + market)::INT AS paired_days,
       stddev_samp(own) FILTER (market IS NOT NULL) * sqrt(252) AS volatility,
       covar_pop(own, market) / nullif(var_pop(market) FILTER (own IS NOT NULL), 0) AS beta,
       max(fall) AS max_drawdown
FROM moves
LEFT JOIN (SELECT trade_date, own AS market FROM moves WHERE symbol = '^GDAXI') USING (trade_date)
GROUP BY symbol, year
HAVING paired_days >= 30
