WITH r AS (
    SELECT url, unnest(list_distinct(gallery)) AS image_url FROM card_records WHERE url IS NOT NULL
)
SELECT image_url, count(DISTINCT url) AS listings, count(*) AS cards
FROM r
WHERE image_url IS NOT NULL
GROUP BY image_url
HAVING count(DISTINCT url) >= 2
