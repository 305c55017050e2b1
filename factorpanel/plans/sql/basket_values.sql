-- The daily values of the score baskets of a table named screen.
WITH days AS (SELECT *, year(trade_date)::INT - 1 AS fiscal_year FROM ${day_prices} WHERE price > 0),
members AS (
    SELECT p_score, fiscal_year, symbol, eoy_price
    FROM screen JOIN (SELECT ticker, min(symbol) AS symbol FROM ${listed_pairs} GROUP BY ALL) USING (ticker)
    WHERE eoy_price > 0
), benchmark AS (
    SELECT trade_date, fiscal_year, if(eoy_price > 0, price / eoy_price, NULL) AS benchmark_value
    FROM days LEFT JOIN (SELECT *, year AS fiscal_year FROM ${annual_returns}) USING (symbol, fiscal_year)
    WHERE symbol = '^GDAXI'
), held AS (SELECT * FROM members JOIN benchmark USING (fiscal_year))
SELECT p_score, held.trade_date, held.fiscal_year, count(*) AS holdings,
       count(*) FILTER (days.trade_date = held.trade_date) AS traded,
       avg(coalesce(price, eoy_price) / eoy_price) AS basket_value, benchmark_value
FROM held ASOF LEFT JOIN days
    ON days.symbol = held.symbol AND days.fiscal_year = held.fiscal_year
    AND held.trade_date >= days.trade_date
GROUP BY ALL
