-- The ratio panel without the columns that equal a later one.
SELECT ticker, fiscal_year, metric_key, amount
FROM ${ratio_metrics} ANTI JOIN ${duplicate_column_report} USING (metric_key)
