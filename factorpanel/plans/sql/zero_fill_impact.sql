-- The signals whose compared values are all finite; a sum is finite only if its terms are.
SELECT ticker, fiscal_year, p_score, list_count(tested)::INT AS testable_signals,
       coalesce(list_sum(tested), 0)::INT AS supported_score,
       p_score - supported_score AS unsupported_points
FROM (
    SELECT *, [
        if(isfinite(roa), sig_roa_positive, NULL),
        if(isfinite(ocf), sig_ocf_positive, NULL),
        if(isfinite(roa + lag(roa) OVER by_year), sig_roa_up, NULL),
        if(isfinite(ocf + net_income), sig_accruals, NULL),
        if(isfinite(lt_debt + lag(lt_debt) OVER by_year), sig_debt_down, NULL),
        if(isfinite(current_ratio + lag(current_ratio) OVER by_year), sig_liquidity_up, NULL),
        if(isfinite(shares_mil + lag(shares_mil) OVER by_year), sig_no_dilution, NULL),
        if(isfinite(gross_margin + lag(gross_margin) OVER by_year), sig_margin_up, NULL),
        if(isfinite(asset_turnover + lag(asset_turnover) OVER by_year), sig_turnover_up, NULL)
    ] AS tested
    FROM ${scored_panel}
    WINDOW by_year AS (PARTITION BY ticker ORDER BY fiscal_year)
)
