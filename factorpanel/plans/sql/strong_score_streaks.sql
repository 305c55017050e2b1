-- Unbroken runs of years with a score of seven or more.
WITH strong AS (
    SELECT *, max(fiscal_year) OVER () AS final_year FROM ${screen} QUALIFY p_score >= 7
), runs AS (
    SELECT *, fiscal_year - row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year) AS run
    FROM strong
)
SELECT ticker, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
       count(*)::INT AS streak_years, avg(p_score) AS mean_p_score,
       bool_or(fiscal_year = final_year) AS ongoing
FROM runs
GROUP BY ticker, run
HAVING streak_years >= 2
