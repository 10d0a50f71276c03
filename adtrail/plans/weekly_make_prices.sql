-- Valid cards per make and Monday-started UTC week of the scrape.
SELECT time_bucket(INTERVAL 7 DAY, scrap_date, TIMESTAMPTZ '1970-01-05 00:00:00+00') AS week_start,
       split_part(vehicle, ' ', 1) AS make,
       count(*) AS cards, count(DISTINCT url) AS listings,
       min(price_usd) AS min_price, max(price_usd) AS max_price, avg(CAST(price_usd AS DOUBLE)) AS avg_price
FROM (@tokenized_checks@)
WHERE is_valid AND scrap_date IS NOT NULL
GROUP BY 1, 2
