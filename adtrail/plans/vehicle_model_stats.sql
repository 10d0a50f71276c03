SELECT vehicle, count(*) AS cards, count(DISTINCT url) AS listings,
       avg(CAST(price_usd AS DOUBLE)) AS avg_price,
       avg(CAST(TRY_CAST(milage AS BIGINT) AS DOUBLE)) AS avg_miles,
       max(year) AS newest_year, min(year) AS oldest_year
FROM (@tokenized_checks@)
WHERE is_valid
GROUP BY vehicle
