-- For each ticker, all the tickers that it reaches through shared symbols.
WITH RECURSIVE pairs AS ${listed_pairs},
reached(ticker, other) AS (
    SELECT ticker, ticker FROM pairs
    UNION
    SELECT reached.ticker, onward.ticker
    FROM reached
    JOIN pairs AS via ON via.ticker = reached.other
    JOIN pairs AS onward ON onward.symbol = via.symbol
)
SELECT reached.ticker, min(other) AS group_ticker, count(DISTINCT other) AS group_tickers,
       count(DISTINCT symbol) AS group_symbols
FROM reached JOIN pairs ON pairs.ticker = reached.other
GROUP BY reached.ticker
