-- Forward returns per tenth of each ranking key.
SELECT factor, fiscal_year, decile, count(*) AS companies, count(forward_return) AS measured,
       avg(forward_return) AS mean_return, median(forward_return) AS median_return
FROM (
    SELECT *, (1 + 10 * (row_number() OVER (market ORDER BY value DESC, ticker) - 1)
                   // count(*) OVER market)::INT AS decile
    FROM ${factor_values}
    WHERE factor IN ('quality_key', 'value_quality_key')
    WINDOW market AS (PARTITION BY factor, fiscal_year)
)
GROUP BY ALL
