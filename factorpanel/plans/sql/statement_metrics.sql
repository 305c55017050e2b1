-- The full statement panel in long form.
SELECT ticker, fiscal_year, metric_key, report_type, item_no, amount FROM ${latest_statement_facts}
