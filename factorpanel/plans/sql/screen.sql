-- The twenty derived columns.
SELECT ticker, fiscal_year, book_value, enterprise_value, book_to_market, ebitda_yield, ebit,
       ebit_yield, eps_yield, roce, COLUMNS('^sig_'), p_score, quality_key, value_quality_key
FROM ${scored_panel}
