-- Every cell of every ratio export.
SELECT ticker, fetched_at, section_no, heading, row_no, (place - 1)::INT AS cell_no, cell_text
FROM ${ratio_export_rows}, unnest(cells) WITH ORDINALITY AS numbered(cell_text, place)
