-- The cells of the published ratio, statement and unit tables, each with its row's download.
WITH items AS ${stored_statement_rows}, units AS (
    SELECT DISTINCT * FROM statement_units
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker)
)
SELECT fetched_at, table_name, ticker, period_end::VARCHAR AS row_key, column_name, amount,
       NULL::VARCHAR AS text_value
FROM ${stored_ratio_cells}
UNION ALL
SELECT fetched_at, table_name, ticker, item_no::VARCHAR, name, value, NULL
FROM (UNPIVOT items ON parent_no, COLUMNS('year_.*'))
UNION ALL
SELECT fetched_at, table_name, ticker, item_no::VARCHAR, 'title', NULL, title FROM items
UNION ALL
SELECT fetched_at, 'fin_unit', ticker, '', unnest(['fiscal_year_end', 'currency']),
       unnest([fiscal_year_end, NULL]), unnest([NULL, currency])
FROM units
