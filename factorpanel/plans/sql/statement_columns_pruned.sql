-- Per company, the first of each set of items with exactly the same cells.
WITH metrics AS ${latest_statement_facts},
contents AS (
    SELECT ticker, metric_key, min([coalesce(renamed, 0), report_no, item_no]) AS place,
           list((fiscal_year, amount) ORDER BY fiscal_year) FILTER (amount IS NOT NULL) AS cells
    FROM metrics
    GROUP BY ALL
), firsts AS (
    SELECT * FROM contents QUALIFY row_number() OVER (PARTITION BY ticker, cells ORDER BY place) = 1
)
SELECT ticker, fiscal_year, metric_key, amount
FROM metrics SEMI JOIN firsts USING (ticker, metric_key)
