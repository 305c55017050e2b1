-- The cells of each table row as its newest download gives them.
SELECT table_name, ticker, period_end, fetched_at, column_name,
       try_cast(amount::VARCHAR AS DECIMAL(20, 5)) AS amount
FROM ${named_ratio_facts}
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY table_name, ticker, period_end)
    AND rank() OVER (PARTITION BY ticker, fetched_at, table_name, column_name
                     ORDER BY section_no, row_no) = 1
