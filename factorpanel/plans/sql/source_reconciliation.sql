-- Three measures for each company-year that both sources have.
WITH ratios AS ${ratio_metrics},
statements AS ${statement_metrics},
wanted AS (
    SELECT *, unnest(['revenue', 'net_income', 'shares']) AS measure,
           unnest(['REVENUEMIL1', 'NETINCOMEMIL1', 'SHARESMIL1']) AS ratio_key,
           unnest(['REVENUE2', 'NETINCOME2', 'BASIC_NOS2']) AS statement_key
    FROM (SELECT ticker, fiscal_year FROM ratios
          INTERSECT SELECT ticker, fiscal_year FROM statements)
)
SELECT ticker, fiscal_year, measure, r.amount * 1e6 AS ratio_amount, s.amount AS statement_amount,
       CASE WHEN ratio_amount IS NULL OR statement_amount IS NULL THEN 'missing'
            WHEN abs(ratio_amount - statement_amount) <= 1e6 THEN 'agrees'
            WHEN 100 * abs(ratio_amount - statement_amount) <= abs(statement_amount) THEN 'agrees'
            ELSE 'differs' END AS status
FROM wanted
LEFT JOIN (SELECT *, metric_key AS ratio_key FROM ratios) AS r
     USING (ticker, fiscal_year, ratio_key)
LEFT JOIN (SELECT *, metric_key AS statement_key FROM statements) AS s
     USING (ticker, fiscal_year, statement_key)
