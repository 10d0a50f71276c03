SELECT CASE grouping(body, drive, transmission_type) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS level,
       body, drive, transmission_type, count(*) AS cards, avg(CAST(price_usd AS DOUBLE)) AS avg_price
FROM (@tokenized_checks@)
WHERE is_valid
GROUP BY ROLLUP (body, drive, transmission_type)
