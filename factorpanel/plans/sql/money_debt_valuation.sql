-- The combined panel valued as it is, and with three inputs taken from the balance sheet.
WITH money AS (
    SELECT ticker, fiscal_year,
           max(amount) FILTER (metric_key = 'SHORT-TERMDEBT2') AS short_debt,
           max(amount) FILTER (metric_key = 'LONG-TERMDEBT2') AS long_debt,
           max(amount) FILTER (metric_key = 'CURRENTLIABILITIES2') AS liabilities
    FROM ${statement_metrics}
    GROUP BY ALL
), saved_panel AS (
    SELECT * REPLACE (short_debt AS st_debt, long_debt AS lt_debt,
                      liabilities AS current_liabilities)
    FROM ${combined_panel} LEFT JOIN money USING (ticker, fiscal_year)
)
SELECT ticker, fiscal_year, usual.enterprise_value, usual.ebitda_yield, usual.roce,
       rebound.enterprise_value AS money_enterprise_value,
       rebound.ebitda_yield AS money_ebitda_yield, rebound.roce AS money_roce
FROM ${scored_facts} AS usual JOIN ${screen} AS rebound USING (ticker, fiscal_year)
