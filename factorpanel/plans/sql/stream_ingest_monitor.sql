-- Exports and their characters per day and outcome.
SELECT fetched_at::DATE AS fetch_date, coalesce(reason, 'accepted') AS outcome,
       count(*) AS exports, sum(coalesce(length(body), 0))::BIGINT AS body_characters
FROM ${ratio_verdicts}
GROUP BY ALL
