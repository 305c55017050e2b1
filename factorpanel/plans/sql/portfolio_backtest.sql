-- The thirty best of each year, their mean return and the wealth that it compounds to.
WITH held AS (
    SELECT ticker, fiscal_year, forward_return
    FROM ${scored_with_outcomes}
    WHERE enterprise_value > 0 AND fiscal_year <= 2023
    QUALIFY row_number() OVER (PARTITION BY fiscal_year ORDER BY value_quality_key DESC, ticker)
                <= 30
), years AS (
    SELECT now.fiscal_year, count(*)::INT AS holdings,
           (count(*) - count(past.ticker))::INT AS new_holdings,
           (count(*) - count(now.forward_return))::INT AS unpriced,
           avg(coalesce(now.forward_return, 0)) AS portfolio_return
    FROM held AS now
    LEFT JOIN held AS past ON past.ticker = now.ticker AND past.fiscal_year = now.fiscal_year - 1
    GROUP BY ALL
)
SELECT years.*, annual_return AS benchmark_return,
       product(1 + portfolio_return) OVER (ORDER BY fiscal_year) AS wealth,
       product(1 + coalesce(annual_return, 0)) OVER (ORDER BY fiscal_year) AS benchmark_wealth
FROM years LEFT JOIN ${annual_returns} ON symbol = '^GDAXI' AND year = fiscal_year + 1
