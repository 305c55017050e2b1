-- The first five ranks by quality key in each currency and year.
SELECT ticker, fiscal_year, currency,
       (rank() OVER (peer_group ORDER BY quality_key DESC))::INT AS place,
       count(*) OVER peer_group AS peers, p_score, quality_key
FROM ${scored_panel}
WINDOW peer_group AS (PARTITION BY fiscal_year, currency)
QUALIFY place <= 5
