-- Missing, zero and negative values per year and input.
WITH cells AS (
    SELECT fiscal_year, input_name, if(isfinite(raw), raw, NULL) AS value
    FROM (SELECT DISTINCT * FROM saved_panel)
    UNPIVOT INCLUDE NULLS (
        raw FOR input_name IN (COLUMNS(* EXCLUDE (ticker, fiscal_year, currency, winner_12m))))
)
SELECT fiscal_year, input_name, count(*) AS companies, count(*) - count(value) AS missing,
       count(*) FILTER (value = 0) AS zeros, count(*) FILTER (value < 0) AS negatives,
       min(value) AS least_value, max(value) AS greatest_value
FROM cells
GROUP BY fiscal_year, input_name
