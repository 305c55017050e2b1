-- The distinct rows of the saved panel with the twenty derived columns.
WITH panel AS (
    SELECT DISTINCT * FROM saved_panel
), filled AS (
    SELECT ticker, fiscal_year,
           if(isfinite(COLUMNS(* EXCLUDE (ticker, fiscal_year, currency, winner_12m))),
              COLUMNS(* EXCLUDE (ticker, fiscal_year, currency, winner_12m)), 0)
    FROM panel
), measured AS (
    SELECT ticker, fiscal_year, roic AS filled_roic,
           shares_basic * bvps AS book_value,
           if(shares_basic = 0 OR eoy_price = 0, 0,
              shares_basic * eoy_price + st_debt + lt_debt - cash) AS enterprise_value,
           book_value / nullif(enterprise_value, 0) AS book_to_market,
           if(enterprise_value = 0 AND ebitda > 0, 0, ebitda / nullif(enterprise_value, 0))
               AS ebitda_yield,
           revenue - opex AS ebit,
           ebit / nullif(enterprise_value, 0) AS ebit_yield,
           eps / nullif(eoy_price, 0) AS eps_yield,
           ebitda / nullif(assets - current_liabilities, 0) AS roce,
           if(roa > 0, 1, 0) AS sig_roa_positive,
           if(ocf > 0, 1, 0) AS sig_ocf_positive,
           if(roa > lag(roa) OVER by_year, 1, 0) AS sig_roa_up,
           if(ocf > net_income, 1, 0) AS sig_accruals,
           if(lt_debt < lag(lt_debt) OVER by_year, 1, 0) AS sig_debt_down,
           if(current_ratio > lag(current_ratio) OVER by_year, 1, 0) AS sig_liquidity_up,
           if(shares_mil <= lag(shares_mil) OVER by_year, 1, 0) AS sig_no_dilution,
           if(gross_margin > lag(gross_margin) OVER by_year, 1, 0) AS sig_margin_up,
           if(asset_turnover > lag(asset_turnover) OVER by_year, 1, 0) AS sig_turnover_up
    FROM filled
    WINDOW by_year AS (PARTITION BY ticker ORDER BY fiscal_year)
)
SELECT * EXCLUDE (filled_roic),
       sig_roa_positive + sig_ocf_positive + sig_roa_up + sig_accruals + sig_debt_down
           + sig_liquidity_up + sig_no_dilution + sig_margin_up + sig_turnover_up AS p_score,
       p_score * filled_roic AS quality_key,
       ebitda_yield * filled_roic * p_score AS value_quality_key
FROM panel JOIN measured USING (ticker, fiscal_year)
