-- Each subtotal's amount beside the sum of the leaves beneath it.
WITH amounts AS ${latest_reports},
beneath AS (
    SELECT ticker, report_type, item_no AS leaf_no, unnest(numbers[:-2]) AS item_no
    FROM ${item_lineages}
    WHERE is_leaf
), leaf_amounts AS (
    SELECT ticker, report_type, item_no AS leaf_no, period_end, amount AS part FROM amounts
)
SELECT ticker, report_type, item_no, period_end, count(*)::INT AS leaves,
       (count(*) - count(part))::INT AS missing_leaves, sum(part) AS leaf_sum, amount AS reported,
       abs(reported - leaf_sum) <= 0.5 AS agrees
FROM amounts
JOIN beneath USING (ticker, report_type, item_no)
LEFT JOIN leaf_amounts USING (ticker, report_type, leaf_no, period_end)
GROUP BY ticker, report_type, item_no, period_end, amount
