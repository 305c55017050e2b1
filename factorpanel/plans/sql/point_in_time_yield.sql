-- Each priced day with the earnings of the last download from an earlier date.
WITH earnings AS (
    SELECT ticker, fetched_at, max(period_end) AS period_end, arg_max(amount, period_end) AS eps
    FROM ${keyed_ratio_facts}
    WHERE base_key = 'EARNINGSPERSHARE1' AND turn = 1
      AND amount IS NOT NULL AND period_end <= fetched_at::DATE
    GROUP BY ticker, fetched_at
), days AS (
    SELECT ticker, symbol, trade_date, price FROM ${listed_pairs} JOIN ${day_prices} USING (symbol)
)
SELECT days.ticker, symbol, trade_date, period_end, eps, price, eps / nullif(price, 0) AS eps_yield
FROM days ASOF JOIN earnings ON earnings.ticker = days.ticker AND trade_date::TIMESTAMP > fetched_at
