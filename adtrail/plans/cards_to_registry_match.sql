WITH c AS (
    SELECT url, count(*) AS cards, max(scrap_date) AS last_scrap FROM card_records WHERE url IS NOT NULL GROUP BY url
), r AS (
    SELECT source_id || card_url AS url, min(ads_id) AS ads_id, count(*) > 1 AS registered_twice
    FROM ads GROUP BY source_id || card_url
)
SELECT coalesce(c.url, r.url) AS url, r.ads_id, coalesce(r.registered_twice, false) AS registered_twice,
       coalesce(c.cards, 0) AS cards, c.last_scrap
FROM c FULL OUTER JOIN r ON c.url = r.url
