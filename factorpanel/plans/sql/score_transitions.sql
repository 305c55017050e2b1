-- Pairs of scores in consecutive years, except from a company's first row.
WITH scores AS (
    SELECT *, min(fiscal_year) OVER (PARTITION BY ticker) AS first_year FROM ${screen}
)
SELECT now.p_score AS from_score, later.p_score AS to_score, count(*) AS moves,
       moves / sum(moves) OVER (PARTITION BY from_score) AS share
FROM scores AS now
JOIN scores AS later ON later.ticker = now.ticker AND later.fiscal_year = now.fiscal_year + 1
WHERE now.fiscal_year > now.first_year
GROUP BY from_score, to_score
