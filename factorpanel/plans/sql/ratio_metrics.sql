-- The full ratio panel in long form.
SELECT ticker, fiscal_year, metric_key, section_no, row_no, amount FROM ${latest_ratio_facts}
