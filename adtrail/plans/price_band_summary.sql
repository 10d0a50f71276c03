SELECT year, price_range, count(*) AS cards, count(DISTINCT url) AS listings,
       min(price_usd) AS min_price, max(price_usd) AS max_price, avg(CAST(price_usd AS DOUBLE)) AS avg_price
FROM (@tokenized_checks@)
WHERE is_valid
GROUP BY year, price_range
