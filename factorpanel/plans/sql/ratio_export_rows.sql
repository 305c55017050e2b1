-- Every data row of every ratio export, with its section, heading and cells.
WITH lines AS (
    SELECT ticker, fetched_at, line_no, regexp_replace(raw, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS line,
           len(string_split(line, ',')) > 5 AS is_data
    FROM (SELECT DISTINCT * FROM ratio_payloads),
         unnest(string_split(body, chr(10))) WITH ORDINALITY AS numbered(raw, line_no)
), placed AS (
    SELECT *, count(*) FILTER (NOT is_data) OVER so_far AS run,
           last_value(if(is_data, NULL, nullif(line, '')) IGNORE NULLS) OVER so_far AS heading
    FROM lines
    WINDOW so_far AS (PARTITION BY ticker, fetched_at ORDER BY line_no)
)
SELECT ticker, fetched_at,
       (dense_rank() OVER (PARTITION BY ticker, fetched_at ORDER BY run) - 1)::INT AS section_no,
       heading,
       (row_number() OVER (PARTITION BY ticker, fetched_at, run ORDER BY line_no) - 1)::INT
           AS row_no,
       [if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
FROM placed
WHERE is_data AND heading IS NOT NULL
