-- Two full builds of the screen, one without the downloads from 2024 on.
WITH earlier AS (
    WITH ratio_facts AS (SELECT * FROM ratio_facts WHERE fetched_at < '2024-01-01'),
         statement_units AS (SELECT * FROM statement_units WHERE fetched_at < '2024-01-01')
    SELECT * FROM ${scored_facts}
)
SELECT ticker, fiscal_year,
       CASE WHEN earlier.p_score IS NULL THEN 'added'
            WHEN later.p_score IS NULL THEN 'removed'
            ELSE 'kept' END AS status,
       earlier.p_score AS old_p_score, later.p_score AS new_p_score,
       earlier.value_quality_key AS old_key, later.value_quality_key AS new_key
FROM earlier FULL JOIN ${scored_facts} AS later USING (ticker, fiscal_year)
