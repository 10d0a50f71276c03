SELECT file_path, card_id, url, title, price_primary, description, labels, scrap_date
FROM (SELECT DISTINCT * FROM card_records)
