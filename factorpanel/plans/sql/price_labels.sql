-- Eleven years per listed pair, with the winner flag.
SELECT ticker, symbol, year, eoy_price,
       if(annual_return > benchmark_return + 5e-2, 1, 0) AS winner_12m
FROM (SELECT *, unnest(range(2014, 2025))::INT AS year FROM ${listed_pairs})
LEFT JOIN ${annual_returns} USING (symbol, year)
