-- The id and symbol of every usable listing line, and one benchmark row per file.
WITH lines AS ${listing_lines}
SELECT file_name, row_no, replace(fields[2], 'OSE: ', 'XOSL:') AS ticker,
       replace(fields[2], 'OSE: ', '') || '.OL' AS symbol
FROM lines
WHERE contains(file_name, 'oslo') AND len(fields) >= 2
UNION ALL
SELECT file_name, row_no, fields[4],
       replace(CASE WHEN contains(file_name, 'copenhagen') THEN fields[2] || '.CO'
                    WHEN fields[3] = 'EUR' THEN fields[2] || '.HE'
                    WHEN fields[3] = 'NOK' THEN replace(fields[2], 'o', '') || '.OL'
                    WHEN fields[3] = 'DKK' THEN fields[2] || '.CO'
                    ELSE fields[2] || '.ST' END, ' ', '-')
FROM lines
WHERE NOT contains(file_name, 'oslo') AND len(fields) >= 4
UNION ALL
SELECT file_name, count(row_no)::INT, NULL, '^GDAXI'
FROM listing_files LEFT JOIN lines USING (file_name)
WHERE ends_with(file_name, '.txt')
GROUP BY file_name
