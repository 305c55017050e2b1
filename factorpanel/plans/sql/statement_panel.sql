-- The six statement inputs of the screen.
SELECT ticker, fiscal_year, period_end, currency,
       max(amount) FILTER (metric_key = 'BASIC_NOS2') AS shares_basic,
       max(amount) FILTER (metric_key = 'CASHANDCASHEQUIVALENTS2') AS cash,
       max(amount) FILTER (metric_key = 'EBITDA2') AS ebitda,
       max(amount) FILTER (metric_key = 'REVENUE2') AS revenue,
       max(amount) FILTER (metric_key = 'OPERATINGEXPENSES2') AS opex,
       max(amount) FILTER (metric_key = 'ASSETS2') AS assets
FROM ${latest_statement_facts}
GROUP BY ALL
