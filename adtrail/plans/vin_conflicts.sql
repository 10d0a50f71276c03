SELECT "VIN", count(DISTINCT url) AS urls, count(DISTINCT title) AS titles, count(*) AS cards,
       min(scrap_date) AS first_seen, max(scrap_date) AS last_seen
FROM (SELECT *, coalesce(regexp_extract(labels, 'VIN: ([^|]*)', 1), '') AS "VIN" FROM card_records)
WHERE "VIN" <> ''
GROUP BY "VIN"
HAVING count(DISTINCT url) > 1 OR count(DISTINCT title) > 1
