-- The scored panel with the following year's winner flag, price and return.
WITH scored AS ${scored_panel}
SELECT now.*, if(later.winner_12m IN (0, 1), later.winner_12m, NULL) AS outcome,
       if(isfinite(now.eoy_price) AND now.eoy_price > 0
              AND isfinite(later.eoy_price) AND later.eoy_price > 0,
          later.eoy_price / now.eoy_price - 1, NULL) AS forward_return
FROM scored AS now
LEFT JOIN scored AS later ON later.ticker = now.ticker AND later.fiscal_year = now.fiscal_year + 1
