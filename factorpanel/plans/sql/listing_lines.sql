-- The non-empty fields of every listing line that has any.
WITH texts AS (
    SELECT file_name, string_split(decode(file_bytes, 'ignore'), chr(10)) AS lines
    FROM listing_files
    WHERE ends_with(file_name, '.txt')
), split AS (
    SELECT file_name, line_no, [f FOR f IN string_split(line, chr(9)) IF f <> ''] AS fields
    FROM texts, unnest(lines) WITH ORDINALITY AS numbered(line, line_no)
)
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1)::INT AS row_no,
       fields
FROM split
WHERE len(fields) > 0
