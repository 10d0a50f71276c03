SELECT card_id, url, source_file_name, scrap_date,
       'autolot' AS source_id, TIMESTAMPTZ '2023-07-01 00:00:00+00' AS dl_loaded_date
FROM (@tokenized_checks@)
WHERE is_valid
