-- Each listed pair's last price and last known earnings.
WITH last_prices AS (
    SELECT * FROM ${day_prices} QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
), earnings AS (
    SELECT ticker, arg_max(eps, fiscal_year) AS eps
    FROM ${ratio_panel}
    WHERE eps IS NOT NULL
    GROUP BY ticker
)
SELECT ticker, symbol, trade_date, price, eps, eps / nullif(price, 0) AS eps_yield
FROM ${listed_pairs} JOIN last_prices USING (symbol) LEFT JOIN earnings USING (ticker)
