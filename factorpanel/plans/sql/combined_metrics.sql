-- Every known metric of the three sources, in the company-years that have ratios.
WITH ratios AS ${ratio_metrics},
labels AS ${company_labels}
SELECT *
FROM (
    SELECT ticker, fiscal_year, metric_key, amount FROM ratios
    UNION ALL SELECT ticker, fiscal_year, metric_key, amount FROM ${statement_metrics}
    UNION ALL SELECT ticker, fiscal_year, 'EOY_PRICE3', eoy_price FROM labels
    UNION ALL SELECT ticker, fiscal_year, '12MWINNER3', winner_12m FROM labels
)
SEMI JOIN ratios USING (ticker, fiscal_year)
WHERE amount IS NOT NULL
