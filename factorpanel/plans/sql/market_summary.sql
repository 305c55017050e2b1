-- A cube over currency and year.
SELECT ['currency_year', 'currency', 'year', 'all'][grouping(currency, fiscal_year) + 1] AS grain,
       currency, fiscal_year, count(*) AS company_years, count(DISTINCT ticker) AS tickers,
       avg(p_score) AS mean_p_score, avg(if(p_score >= 8, 1, 0)) AS strong_share,
       median(ebitda_yield) FILTER (enterprise_value > 0) AS median_yield
FROM ${scored_panel}
GROUP BY CUBE (currency, fiscal_year)
HAVING company_years > 0
