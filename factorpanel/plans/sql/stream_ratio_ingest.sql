-- Each section and period as the newest export that has it gives it.
SELECT ticker, section_no, period_end, row_no, row_label, amount, fetched_at
FROM ${load_ratios}
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, section_no, period_end)
