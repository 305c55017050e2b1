-- Holdings over the limit are capped and the rate for the others is raised, until it stays.
WITH RECURSIVE members AS (
    SELECT ticker, fiscal_year, currency, shares_basic * eoy_price AS market_value
    FROM ${scored_panel}
    WHERE p_score >= 7 AND currency IS NOT NULL
      AND isfinite(shares_basic) AND shares_basic > 0 AND isfinite(eoy_price) AND eoy_price > 0
), passes AS (
    SELECT fiscal_year, currency, count(*) AS n, list(market_value) AS uncapped,
           1 / sum(market_value) AS rate
    FROM members
    GROUP BY ALL
    UNION ALL
    SELECT fiscal_year, currency, n, rest, (1 - (n - len(rest)) * 3 / n) / list_sum(rest)
    FROM (SELECT *, [v FOR v IN uncapped IF v * rate <= 3 / n] AS rest FROM passes)
    WHERE len(rest) < len(uncapped)
)
SELECT ticker, fiscal_year, currency, market_value,
       least(3 / max(n), max(rate) * market_value) AS weight
FROM members JOIN passes USING (fiscal_year, currency)
GROUP BY ticker, fiscal_year, currency, market_value
