SELECT file_path, card_id, url, scrap_date, count(*) AS copies
FROM card_records
GROUP BY file_path, gallery, card_id, url, title, price_primary, price_history, options, vehicle_history, comment,
         location, labels, description, scrap_date
HAVING count(*) >= 2
