WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS removed
    FROM trimmed
), cleaned AS (
    SELECT doc_id, count(*) FILTER (removed) AS n,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT removed), '') AS remainder
    FROM judged GROUP BY ALL
)
SELECT doc_id, remainder AS text, coalesce(n, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
