-- Every field of every listing line.
SELECT file_name, row_no, (place - 1)::INT AS field_no, field_text
FROM ${listing_lines}, unnest(fields) WITH ORDINALITY AS numbered(field_text, place)
