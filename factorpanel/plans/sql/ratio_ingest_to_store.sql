-- The rows from the stored facts and those from the exports; the later stands, or else the export.
WITH cells AS (
    SELECT *, false AS is_export FROM ${stored_ratio_cells}
    UNION ALL
    (WITH ratio_facts AS ${load_ratios} SELECT *, true FROM ${stored_ratio_cells})
)
SELECT table_name, ticker, period_end, column_name, amount,
       CASE WHEN NOT is_export THEN 'kept'
            WHEN bool_and(is_export) OVER same_row THEN 'inserted'
            ELSE 'replaced' END AS origin
FROM cells
WINDOW same_row AS (PARTITION BY table_name, ticker, period_end)
QUALIFY rank() OVER (same_row ORDER BY fetched_at DESC, is_export DESC) = 1 AND amount IS NOT NULL
