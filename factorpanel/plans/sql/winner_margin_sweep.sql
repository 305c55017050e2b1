-- Winners per year at five margins.
WITH trials AS (
    SELECT *, annual_return > benchmark_return + margin_points / 100 AS wins
    FROM (SELECT *, unnest([0, 2, 5, 10, 20]) AS margin_points FROM ${annual_returns})
    WHERE symbol <> '^GDAXI' AND annual_return IS NOT NULL AND benchmark_return IS NOT NULL
)
SELECT year, margin_points, count(*) AS symbols, count(*) FILTER (wins) AS winners,
       count(*) FILTER (wins AND eoy_price IS NULL) AS carried_winners,
       winners / symbols AS winner_share
FROM trials
GROUP BY year, margin_points
