-- One row per company-year with a positive enterprise value and factor that is not null.
SELECT *
FROM (
    SELECT ticker, fiscal_year, currency, forward_return, book_to_market, ebitda_yield, ebit_yield,
           eps_yield, roce, p_score::DOUBLE AS p_score, quality_key, value_quality_key
    FROM ${scored_with_outcomes}
    WHERE enterprise_value > 0
) UNPIVOT (value FOR factor IN (book_to_market, ebitda_yield, ebit_yield, eps_yield, roce, p_score,
                                quality_key, value_quality_key))
