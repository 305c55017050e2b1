-- The ten greatest value-and-quality keys of each year.
SELECT fiscal_year,
       (row_number() OVER (PARTITION BY fiscal_year ORDER BY value_quality_key DESC, ticker))::INT
           AS place,
       ticker, p_score, ebitda_yield, value_quality_key
FROM ${screen}
WHERE value_quality_key IS NOT NULL
QUALIFY place <= 10
