SELECT card_id, title, price_primary, price_history, location, labels, description, vehicle_history, comment,
       options, gallery, url, scrap_date, 'autolot' AS source_id,
       TIMESTAMPTZ '2023-07-01 00:00:00+00' AS dl_loaded_date, file_path AS input_file_name
FROM card_records
