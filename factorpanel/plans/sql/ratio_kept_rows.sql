-- The rows, other than headers, of the sections that match the layout.
WITH matching AS (
    SELECT *, max(len(cells)) OVER (PARTITION BY ticker, fetched_at, section_no) - 1 AS periods
    FROM ${ratio_export_rows} JOIN ratio_layout USING (section_no, heading)
)
SELECT ticker, fetched_at, section_no, section_name, periods, cells[1] AS row_label,
       (row_number() OVER (PARTITION BY ticker, fetched_at, section_no ORDER BY row_no) - 1)::INT
           AS line_no,
       [regexp_replace(replace(cell, ',', ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
        FOR cell IN cells[2:]] AS texts,
       section_no = first_value(section_no) OVER export AS in_first_section,
       nullif(regexp_extract(first_value(cells[1]) OVER export, ' ([A-Z]+) Mil$', 1), '')
           AS currency
FROM matching
WHERE row_no > 0 OR NOT regexp_full_match(coalesce(cells[2], ''), '\d{4}-\d{2}')
WINDOW export AS (PARTITION BY ticker, fetched_at ORDER BY section_no, row_no)
