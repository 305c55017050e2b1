-- Both ranks of every valued company with a known return on capital, and the place of their sum.
SELECT *, yield_rank + roic_rank AS rank_sum,
       row_number() OVER (PARTITION BY fiscal_year ORDER BY yield_rank + roic_rank, ticker) AS place
FROM (
    SELECT ticker, fiscal_year,
           rank() OVER (PARTITION BY fiscal_year ORDER BY ebitda_yield DESC) AS yield_rank,
           rank() OVER (PARTITION BY fiscal_year ORDER BY roic DESC) AS roic_rank
    FROM ${scored_panel}
    WHERE enterprise_value > 0 AND isfinite(roic)
)
