-- The keyed facts of each company's latest finished download, in its balance sheet's periods.
WITH latest AS (
    SELECT *, list_position(['bs', 'cf', 'is'], report_type) AS report_no,
           if(report_type = 'is', list_position(['Basic', 'Diluted'], title), NULL) AS renamed
    FROM (SELECT DISTINCT * FROM statement_facts)
    JOIN (SELECT DISTINCT ticker, fetched_at, currency FROM statement_units)
         USING (ticker, fetched_at)
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker)
), titled AS (
    SELECT *, title || CASE WHEN renamed IS NULL THEN ''
                            WHEN item_no = min(item_no) OVER same_title THEN '_eps'
                            ELSE '_nos' END AS full_title
    FROM latest
    WHERE report_no IS NOT NULL
    WINDOW same_title AS (PARTITION BY ticker, report_type, title)
), keyed AS (
    SELECT *, upper(list_reduce([full_title, ' ', 'SEK', 'EUR', 'NOK', 'USD', 'DKK', 'GBP'],
                                lambda label, noise: replace(label, noise, ''))) || '2' AS base_key
    FROM titled
)
SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount),
       year(period_end - INTERVAL 11 MONTHS)::INT AS fiscal_year,
       concat(base_key, '_' || nullif(dense_rank() OVER same_key, 1)) AS metric_key
FROM keyed
WINDOW same_key AS (PARTITION BY ticker, base_key ORDER BY report_no, item_no)
QUALIFY bool_or(report_type = 'bs') OVER (PARTITION BY ticker, period_end)
