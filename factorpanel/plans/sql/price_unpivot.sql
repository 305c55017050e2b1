-- The first usable close of each sheet, symbol and day.
SELECT sheet_id, symbols[symbol_no] AS symbol, quote.trade_date AS trade_date,
       first(close ORDER BY quote_no, symbol_no) AS adj_close
FROM price_sheets,
     unnest(quotes) WITH ORDINALITY AS days(quote, quote_no),
     unnest(quote.closes) WITH ORDINALITY AS entries(close, symbol_no)
WHERE symbols[symbol_no] IS NOT NULL AND quote.trade_date IS NOT NULL AND isfinite(close)
GROUP BY ALL
