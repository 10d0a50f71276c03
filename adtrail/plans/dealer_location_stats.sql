WITH s AS (
    SELECT *,
           CASE WHEN strpos(location, ', ') > 0
                 AND regexp_full_match(split_part(string_split(location, ', ')[-1], ' ', 1), '[A-Z]{2}')
                THEN split_part(string_split(location, ', ')[-1], ' ', 1) END AS state
    FROM (@tokenized_checks@)
    WHERE is_valid
)
SELECT state, count(*) AS cards, count(DISTINCT url) AS listings, count(DISTINCT location) AS dealers,
       avg(CAST(price_usd AS DOUBLE)) AS avg_price
FROM s
GROUP BY state
