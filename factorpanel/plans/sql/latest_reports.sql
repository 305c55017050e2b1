-- The distinct facts of each company's latest download of each report.
SELECT DISTINCT * REPLACE (if(isfinite(amount), amount, NULL) AS amount)
FROM statement_facts
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, report_type)
