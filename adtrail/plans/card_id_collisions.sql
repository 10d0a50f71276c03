SELECT card_id, count(DISTINCT url) AS listings, count(*) AS cards,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM card_records) AS share
FROM card_records
WHERE card_id IS NOT NULL AND url IS NOT NULL
GROUP BY card_id
HAVING count(DISTINCT url) >= 2
