-- Strong companies at or above the value four fifths of the way up their year.
SELECT ticker, fiscal_year, book_to_market,
       max(book_to_market) FILTER (place = ceil(4 * n / 5)) OVER (PARTITION BY fiscal_year)
           AS cutoff,
       p_score
FROM (
    SELECT *, row_number() OVER (PARTITION BY fiscal_year ORDER BY book_to_market) AS place,
           count(*) OVER (PARTITION BY fiscal_year) AS n
    FROM ${screen}
    WHERE enterprise_value > 0
)
QUALIFY book_to_market >= cutoff AND p_score >= 8
