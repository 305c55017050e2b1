-- Every stored column as the sorted list of its filled cells; equal lists are equal columns.
WITH items AS ${statement_upsert},
panel AS (SELECT DISTINCT * FROM saved_panel),
cells AS (
    SELECT table_name, column_name, ticker, period_end::VARCHAR AS part, amount::VARCHAR AS value
    FROM ${ratio_upsert}
    UNION ALL BY NAME
    UNPIVOT (SELECT table_name, ticker, item_no::VARCHAR AS part,
                    COLUMNS(* EXCLUDE (table_name, ticker, item_no))::VARCHAR FROM items)
    ON COLUMNS(* EXCLUDE (table_name, ticker, part)) INTO NAME column_name VALUE value
    UNION ALL BY NAME
    UNPIVOT (SELECT 'fin_unit' AS table_name, ticker, fiscal_year_end::VARCHAR AS fiscal_year_end,
                    currency FROM ${unit_upsert})
    ON fiscal_year_end, currency INTO NAME column_name VALUE value
    UNION ALL BY NAME
    UNPIVOT (SELECT 'saved_panel' AS table_name, ticker, fiscal_year::VARCHAR AS part, currency,
                    (COLUMNS(* EXCLUDE (ticker, fiscal_year, currency)) + 0e0)::VARCHAR
             FROM panel)
    ON COLUMNS(* EXCLUDE (table_name, ticker, part)) INTO NAME column_name VALUE value
), columns AS (
    SELECT DISTINCT table_name, column_name, '' AS kind, 0 AS place FROM ${metric_dictionary}
    UNION ALL
    SELECT table_name, column_name, column_type, place
    FROM (SELECT DISTINCT table_name FROM items),
         (SELECT *, row_number() OVER () AS place FROM (DESCRIBE ${statement_upsert}))
    WHERE column_name NOT IN ('table_name', 'ticker', 'item_no')
    UNION ALL
    SELECT DISTINCT table_name, column_name, column_name, 0 FROM cells WHERE table_name = 'fin_unit'
    UNION ALL
    SELECT 'saved_panel', column_name, column_type, row_number() OVER ()
    FROM (DESCRIBE saved_panel)
    WHERE column_name NOT IN ('ticker', 'fiscal_year') AND EXISTS (FROM panel)
), contents AS (
    SELECT table_name, column_name, kind, place, count(value) AS filled,
           list((ticker, part, value) ORDER BY ticker, part) AS content
    FROM columns
    LEFT JOIN (FROM cells WHERE column_name IN ('title', 'currency') OR value NOT IN ('nan', '-nan'))
        USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, filled,
       nullif(arg_max(column_name, (place, column_name))
                  OVER (PARTITION BY table_name, kind, content), column_name) AS same_as
FROM contents
