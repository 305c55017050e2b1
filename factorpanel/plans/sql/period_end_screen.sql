-- A period that is moved on by eleven months starts in the year in which it really ends.
WITH ratio_facts AS (
    SELECT * REPLACE (last_day(period_end + INTERVAL 11 MONTHS) AS period_end) FROM ratio_facts
), statement_facts AS (
    SELECT * REPLACE (last_day(period_end + INTERVAL 11 MONTHS) AS period_end) FROM statement_facts
), saved_panel AS ${combined_panel}
SELECT *
FROM (SELECT ticker, fiscal_year, currency, eoy_price, winner_12m FROM saved_panel)
JOIN ${screen} USING (ticker, fiscal_year)
