-- The return since the same month a year before, against the benchmark's.
WITH months AS ${month_end_prices},
returns AS (
    SELECT now.symbol, now.month_end, now.price AS month_price,
           now.price / nullif(past.price, 0) - 1 AS return_12m
    FROM months AS now
    LEFT JOIN months AS past
      ON past.symbol = now.symbol AND past.month_end = last_day(now.month_end - INTERVAL 12 MONTHS)
)
SELECT own.*, market.return_12m AS benchmark_return,
       if(own.return_12m > market.return_12m + 5e-2, 1, 0) AS winner_12m
FROM returns AS own
LEFT JOIN returns AS market ON market.symbol = '^GDAXI' AND market.month_end = own.month_end
WHERE own.symbol <> '^GDAXI'
