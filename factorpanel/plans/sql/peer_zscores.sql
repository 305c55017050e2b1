-- Values clipped at the first and last twentieth of their peers, then standardised.
WITH placed AS (
    SELECT *, row_number() OVER (peers ORDER BY value) AS place, count(*) OVER peers AS n
    FROM ${factor_values}
    WHERE factor IN ('book_to_market', 'ebitda_yield', 'eps_yield', 'roce')
    WINDOW peers AS (PARTITION BY factor, fiscal_year, currency)
), limited AS (
    SELECT *, least(greatest(value, max(value) FILTER (place = ceil(n / 20)) OVER peers),
                    max(value) FILTER (place = ceil(19 * n / 20)) OVER peers) AS clipped
    FROM placed
    WINDOW peers AS (PARTITION BY factor, fiscal_year, currency)
)
SELECT ticker, fiscal_year, factor, clipped,
       if(min(clipped) OVER peers < max(clipped) OVER peers,
          (clipped - avg(clipped) OVER peers) / stddev_samp(clipped) OVER peers, NULL) AS z_score
FROM limited
WINDOW peers AS (PARTITION BY factor, fiscal_year, currency)
