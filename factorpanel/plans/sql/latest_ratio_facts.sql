-- The keyed facts of each company's latest download, in the years of its first section.
SELECT *, year(period_end - INTERVAL 11 MONTHS)::INT AS fiscal_year,
       base_key || if(turn > 1, '_' || turn, '') AS metric_key
FROM (
    SELECT *, min(section_no) OVER (PARTITION BY ticker, fetched_at) AS first_section
    FROM ${keyed_ratio_facts}
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker)
)
QUALIFY bool_or(section_no = first_section) OVER (PARTITION BY ticker, period_end)
