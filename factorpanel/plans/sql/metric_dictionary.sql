-- Every section and label with its storage names.
SELECT section_name, row_label, table_name, column_name, count(DISTINCT ticker) AS tickers,
       count(*) OVER (PARTITION BY table_name, column_name) > 1 AS collides
FROM ${named_ratio_facts}
GROUP BY section_name, row_label, table_name, column_name
