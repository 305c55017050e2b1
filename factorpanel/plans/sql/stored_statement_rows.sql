-- Each item position as the newest download that has it gives it.
WITH cells AS (
    SELECT DISTINCT ticker, fetched_at, item_no, parent_no, title[:500] AS title,
           CASE report_type WHEN 'is' THEN 'fin_income_statement'
                            WHEN 'bs' THEN 'fin_balance_sheet'
                            WHEN 'cf' THEN 'fin_cash_flow' END AS table_name,
           year(period_end) AS year, try_cast(amount::VARCHAR AS DECIMAL(20, 5)) AS amount
    FROM statement_facts
)
SELECT table_name, ticker, item_no, fetched_at, parent_no, title,
       max(amount) FILTER (year = 2019) AS year_2019, max(amount) FILTER (year = 2020) AS year_2020,
       max(amount) FILTER (year = 2021) AS year_2021, max(amount) FILTER (year = 2022) AS year_2022,
       max(amount) FILTER (year = 2023) AS year_2023, max(amount) FILTER (year = 2024) AS year_2024,
       max(amount) FILTER (year = 2025) AS year_2025, max(amount) FILTER (year = 2026) AS year_2026
FROM cells
WHERE table_name IS NOT NULL
GROUP BY table_name, ticker, item_no, fetched_at, parent_no, title
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY table_name, ticker, item_no)
