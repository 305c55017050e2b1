-- Each group's values as a list, from which outliers are taken until it has none.
WITH RECURSIVE passes AS (
    SELECT factor, fiscal_year, count(*) AS total, list(value) AS remaining
    FROM ${factor_values}
    WHERE factor IN ('book_to_market', 'ebitda_yield', 'eps_yield', 'roce')
    GROUP BY ALL
    UNION ALL
    SELECT factor, fiscal_year, total, [v FOR v IN remaining IF abs(v - mean) <= 3 * spread] AS rest
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS spread FROM passes)
    WHERE list_min(remaining) < list_max(remaining) AND len(rest) < len(remaining)
)
SELECT factor, fiscal_year, len(remaining) AS kept, total - kept AS discarded,
       list_avg(remaining) AS mean_value, list_stddev_pop(remaining) AS std_dev,
       list_min(remaining) AS least_value, list_max(remaining) AS greatest_value
FROM passes
QUALIFY kept = min(kept) OVER (PARTITION BY factor, fiscal_year)
