-- Downloads per company and currency in either table.
SELECT ticker, currency, count(*) FILTER (feed = 'statements') AS statement_downloads,
       count(*) FILTER (feed = 'ratios') AS ratio_downloads,
       min(fetched_at)::DATE AS first_seen, max(fetched_at)::DATE AS last_seen,
       count(*) OVER (PARTITION BY ticker) > 1 AS mixed
FROM (
    SELECT ticker, currency, fetched_at, 'statements' AS feed FROM statement_units
    UNION
    SELECT ticker, currency, fetched_at, 'ratios' FROM ratio_facts
)
GROUP BY ticker, currency
