-- Panel rows whose period ends after their year, with the price at both ends.
WITH months AS ${month_end_prices},
years AS (
    SELECT ticker, fiscal_year, period_end, make_date(fiscal_year, 12, 31) AS year_end,
           max(amount) FILTER (metric_key = 'EARNINGSPERSHARE1') AS eps
    FROM ${latest_ratio_facts}
    GROUP BY ALL
)
SELECT ticker, fiscal_year, period_end, (period_end - year_end)::INT AS lookahead_days,
       early.price AS panel_price, late.price AS period_end_price,
       eps / nullif(early.price, 0) AS panel_yield, eps / nullif(late.price, 0) AS period_end_yield
FROM years
LEFT JOIN (SELECT ticker, min(symbol) AS least FROM ${listed_pairs} GROUP BY ticker) USING (ticker)
LEFT JOIN months AS early ON early.symbol = least AND early.month_end = year_end
LEFT JOIN months AS late ON late.symbol = least AND late.month_end = period_end
WHERE period_end > year_end
