-- The stored rows that the latest download of their report did not write.
SELECT table_name, ticker, item_no, title, fetched_at AS written_at,
       max(fetched_at) OVER (PARTITION BY table_name, ticker) AS latest_at
FROM ${stored_statement_rows}
QUALIFY written_at < latest_at
