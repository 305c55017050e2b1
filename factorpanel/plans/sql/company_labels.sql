-- The price labels of each company's least symbol.
SELECT ticker, year AS fiscal_year, eoy_price, winner_12m
FROM ${price_labels}
QUALIFY symbol = min(symbol) OVER (PARTITION BY ticker)
