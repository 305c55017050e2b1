-- The day prices of 25 to 31 December of the priced years, for the symbols of the universe.
SELECT *
FROM ${day_prices}
WHERE year(trade_date) BETWEEN 2014 AND 2024 AND month(trade_date) = 12 AND day(trade_date) >= 25
  AND symbol IN (SELECT symbol FROM ${universe_from_files})
