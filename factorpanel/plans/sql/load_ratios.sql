-- One fact per kept row and period of every faultless export.
SELECT ticker, fetched_at, currency, section_no,
       section_name || if(in_first_section, ' ' || currency, '') AS section_name,
       line_no AS row_no, row_label,
       last_day(try_cast(first_period || '-01' AS DATE) + to_years(period_no::INT)) AS period_end,
       try_cast(texts[period_no + 1] AS DOUBLE) AS amount
FROM ${ratio_kept_rows} JOIN ${ratio_verdicts} USING (ticker, fetched_at),
     unnest(range(periods)) AS numbered(period_no)
WHERE reason IS NULL
