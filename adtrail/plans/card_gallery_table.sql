SELECT card_id, CAST(generate_subscripts(gallery, 1) - 1 AS INTEGER) AS num, unnest(gallery) AS url, scrap_date,
       'autolot' AS source_id, TIMESTAMPTZ '2023-07-01 00:00:00+00' AS dl_loaded_date
FROM (@tokenized_checks@)
WHERE is_valid
