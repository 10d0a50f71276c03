-- Latest distinct valid observation per url (ties on scrap_date go to the larger file_path).
WITH d AS (
    SELECT DISTINCT file_path, card_id, url, title, price_primary, price_history, options, vehicle_history,
           comment, location, labels, description, gallery, scrap_date, price_usd, milage, year, vehicle
    FROM (@tokenized_checks@)
    WHERE is_valid AND url IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY scrap_date DESC NULLS LAST, file_path DESC) AS rn,
           count(*) OVER (PARTITION BY url) AS observations,
           min(scrap_date) OVER (PARTITION BY url) AS first_seen
    FROM d
)
SELECT url, card_id, scrap_date, price_usd, milage, year, vehicle, observations, first_seen
FROM r WHERE rn = 1
