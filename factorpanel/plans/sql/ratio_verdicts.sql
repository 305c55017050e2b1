-- Every ratio export with its first period and its first fault, if it has one.
WITH shapes AS (
    SELECT ticker, fetched_at, max(section_no) + 1 AS sections,
           max(cells[2]) FILTER (section_no = 0 AND row_no = 0) AS first_period
    FROM ${ratio_export_rows}
    GROUP BY ALL
), contents AS (
    SELECT ticker, fetched_at, max(currency) AS currency,
           bool_and(list_bool_and([regexp_full_match(t, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?')
                                   FOR t IN texts])) AS all_numbers
    FROM ${ratio_kept_rows}
    GROUP BY ALL
)
SELECT ticker, fetched_at, body, first_period,
       CASE WHEN regexp_full_match(coalesce(body, ''), '[\s\pZ]*') THEN 'empty_body'
            WHEN len(string_split(split_part(body, chr(10), 1), ',')) > 5 THEN 'data_first'
            WHEN coalesce(sections, 0) < 12 THEN 'few_sections'
            WHEN NOT regexp_full_match(coalesce(first_period, ''), '\d{4}-(0[1-9]|1[0-2])')
                THEN 'bad_period'
            WHEN NOT all_numbers THEN 'bad_number'
            WHEN currency IS NULL THEN 'no_currency'
       END AS reason
FROM (SELECT DISTINCT * FROM ratio_payloads)
LEFT JOIN shapes USING (ticker, fetched_at)
LEFT JOIN contents USING (ticker, fetched_at)
