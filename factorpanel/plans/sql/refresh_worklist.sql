-- The last date of each feed of each listed company, where that is too old or absent.
WITH pairs AS ${listed_pairs},
feeds AS (
    SELECT ticker, 'ratios' AS feed, max(fetched_at)::DATE AS last_date, DATE '2023-07-01' AS since
    FROM pairs LEFT JOIN ratio_facts USING (ticker)
    GROUP BY ticker
    UNION ALL
    SELECT ticker, 'statements', max(fetched_at)::DATE, DATE '2023-07-01'
    FROM pairs LEFT JOIN statement_units USING (ticker)
    GROUP BY ticker
    UNION ALL
    SELECT ticker, 'prices', max(trade_date), DATE '2024-12-25'
    FROM pairs LEFT JOIN ${day_prices} USING (symbol)
    GROUP BY ticker
)
SELECT ticker, feed, if(last_date IS NULL, 'absent', 'stale') AS reason, last_date
FROM feeds
WHERE last_date IS NULL OR last_date < since
