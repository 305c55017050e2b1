-- Each export with every cash-flow response of the following 24 hours.
SELECT DISTINCT ticker, r.fetched_at AS ratio_at, s.fetched_at AS statement_at,
       (epoch_us(s.fetched_at) - epoch_us(r.fetched_at)) // 1000000 AS wait_seconds
FROM ratio_payloads AS r JOIN statement_payloads AS s USING (ticker)
WHERE r.body IS NOT NULL AND s.body IS NOT NULL AND s.report_type = 'cf'
  AND s.fetched_at BETWEEN r.fetched_at AND r.fetched_at + INTERVAL 24 HOURS
