-- The correlation of mid-ranks.
SELECT factor, fiscal_year, count(*) AS companies,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rank_correlation
FROM (
    SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS x,
           (rank() OVER by_return + count(*) OVER by_return) / 2 AS y
    FROM ${factor_values}
    WHERE forward_return IS NOT NULL
    WINDOW by_value AS (PARTITION BY factor, fiscal_year ORDER BY value),
           by_return AS (PARTITION BY factor, fiscal_year ORDER BY forward_return)
)
GROUP BY factor, fiscal_year
