-- The share of winners after each score, per year and over all years.
SELECT fiscal_year, p_score, count(*) AS cases, sum(outcome)::BIGINT AS winners,
       winners / cases AS hit_rate,
       sum(winners) OVER same_year / sum(cases) OVER same_year AS base_rate
FROM ${scored_with_outcomes}
WHERE outcome IS NOT NULL
GROUP BY GROUPING SETS ((fiscal_year, p_score), (p_score))
WINDOW same_year AS (PARTITION BY fiscal_year)
