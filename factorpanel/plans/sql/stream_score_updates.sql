-- Each company's last two scores.
SELECT ticker, fiscal_year, p_score, lag(p_score) OVER by_year AS previous_score,
       CASE WHEN count(*) OVER by_year < 3 THEN 'none'
            WHEN p_score >= previous_score + 3 THEN 'upgrade'
            WHEN p_score <= previous_score - 3 THEN 'downgrade'
            ELSE 'none' END AS alert
FROM ${screen}
WINDOW by_year AS (PARTITION BY ticker ORDER BY fiscal_year)
QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY ticker)
