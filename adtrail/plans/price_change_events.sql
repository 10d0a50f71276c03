WITH d AS (
    SELECT DISTINCT file_path, card_id, url, title, price_primary, price_history, options, vehicle_history,
           comment, location, labels, description, gallery, scrap_date, price_usd
    FROM (@tokenized_checks@)
    WHERE is_valid AND url IS NOT NULL
), l AS (
    SELECT url, scrap_date, price_usd,
           lag(price_usd) OVER (PARTITION BY url ORDER BY scrap_date NULLS FIRST, file_path) AS prev_price
    FROM d
)
SELECT url, scrap_date, prev_price, price_usd AS price, CAST(price_usd - prev_price AS DECIMAL(11, 0)) AS change,
       CAST(price_usd - prev_price AS DOUBLE) / CAST(prev_price AS DOUBLE) * 100 AS pct_change
FROM l
WHERE prev_price IS NOT NULL AND price_usd <> prev_price
