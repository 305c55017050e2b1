-- Every set of signals that a case shows, grown one signal at a time.
WITH RECURSIVE labelled AS (
    SELECT outcome, [*COLUMNS('^sig_')] AS flags
    FROM ${scored_with_outcomes}
    WHERE outcome IS NOT NULL
), sets AS (
    SELECT outcome, flags, '' AS signals, 0::BIGINT AS last_no FROM labelled
    UNION ALL
    SELECT outcome, flags, signals || next_no, next_no
    FROM (SELECT *, unnest(range(last_no + 1, 10)) AS next_no FROM sets)
    WHERE flags[next_no] = 1
)
SELECT signals, count(*) AS cases, sum(outcome)::BIGINT AS winners, winners / cases AS hit_rate,
       hit_rate / (SELECT nullif(avg(outcome), 0) FROM labelled) AS lift
FROM sets
WHERE signals <> ''
GROUP BY signals
HAVING 100 * cases >= (SELECT count(*) FROM labelled)
