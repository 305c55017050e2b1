-- The latest close of each symbol and day among the history and the sheets.
WITH offers AS (
    SELECT symbol, trade_date, price AS adj_close, fetched_at, NULL AS sheet_id FROM ${day_prices}
    UNION ALL
    SELECT symbol, trade_date, adj_close, fetched_at, sheet_id
    FROM ${price_unpivot} JOIN price_sheets USING (sheet_id)
)
SELECT symbol, trade_date, adj_close,
       CASE WHEN sheet_id IS NULL THEN 'kept'
            WHEN bool_or(sheet_id IS NULL) OVER same_day THEN 'replaced'
            ELSE 'inserted' END AS origin
FROM offers
WINDOW same_day AS (PARTITION BY symbol, trade_date)
QUALIFY row_number() OVER (same_day ORDER BY fetched_at DESC, sheet_id DESC NULLS LAST) = 1
