-- The distinct ratio facts, each with its metric key and its line's turn among that key's lines.
SELECT *, dense_rank() OVER (PARTITION BY ticker, fetched_at, base_key ORDER BY section_no, row_no)
              AS turn
FROM (
    SELECT DISTINCT * REPLACE (if(isfinite(amount), amount, NULL) AS amount),
           upper(list_reduce([row_label, ' ', 'SEK', 'EUR', 'NOK', 'USD', 'DKK', 'GBP', currency],
                             lambda label, noise: replace(label, noise, ''))) || '1' AS base_key
    FROM ratio_facts
)
