WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start, unnest(list_transform(
        range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS content
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(5) AS _(step)
    GROUP BY ALL
), counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        length(regexp_replace(body, '[^A-Z]', '', 'g')) AS n_capitals,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 10 * n_symbols <= n_words AND word_chars BETWEEN 2 * n_words AND 12 * n_words
        AND 2 * n_capitals <= word_chars AND 2 * n_dup_lines <= n_lines AS kept
FROM counts
