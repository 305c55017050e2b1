-- Each ratio column with the last column that has exactly the same cells.
WITH contents AS (
    SELECT metric_key, min([section_no, row_no]) AS place,
           list((ticker, fiscal_year, amount) ORDER BY ticker, fiscal_year)
               FILTER (amount IS NOT NULL) AS cells
    FROM ${ratio_metrics}
    GROUP BY metric_key
)
SELECT metric_key,
       first_value(metric_key) OVER (PARTITION BY cells ORDER BY place DESC, metric_key DESC)
           AS same_as
FROM contents
QUALIFY metric_key <> same_as
