-- The downloads at which a figure first appears or changes.
WITH sightings AS (
    SELECT ticker, section_no, row_label, period_end, fetched_at,
           first(if(isfinite(amount), amount, NULL) ORDER BY row_no) AS amount
    FROM ratio_facts
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM sightings
    WINDOW figure AS (PARTITION BY ticker, section_no, row_label, period_end ORDER BY fetched_at)
    QUALIFY row_number() OVER figure = 1 OR amount IS DISTINCT FROM lag(amount) OVER figure
)
SELECT ticker, section_no, row_label, period_end, (row_number() OVER figure)::INT AS version_no,
       amount, fetched_at AS valid_from, lead(fetched_at) OVER figure AS valid_to
FROM changes
WINDOW figure AS (PARTITION BY ticker, section_no, row_label, period_end ORDER BY fetched_at)
