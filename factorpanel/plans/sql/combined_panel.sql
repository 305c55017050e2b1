-- Ratio rows with their statements and price labels, zero-filled.
WITH statements AS ${statement_panel},
joined AS (
    SELECT *
    FROM ${ratio_panel}
    LEFT JOIN (SELECT * EXCLUDE (period_end, currency) FROM statements) USING (ticker, fiscal_year)
    LEFT JOIN ${company_labels} USING (ticker, fiscal_year)
    LEFT JOIN (SELECT DISTINCT ticker, currency FROM statements) USING (ticker)
)
SELECT ticker, fiscal_year, currency,
       coalesce(COLUMNS(* EXCLUDE (ticker, fiscal_year, currency)), 0)
FROM joined
