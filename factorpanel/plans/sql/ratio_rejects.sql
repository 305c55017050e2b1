-- The ratio exports that have a fault.
SELECT ticker, fetched_at, reason FROM ${ratio_verdicts} WHERE reason IS NOT NULL
