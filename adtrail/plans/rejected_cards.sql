SELECT input_file_name, card_id, scrap_date,
       list_filter([
           CASE WHEN coalesce(trim(card_id) IN ('', '–'), true) THEN 'card_id' END,
           CASE WHEN coalesce(trim(transmission) IN ('', '–'), true) THEN 'transmission' END,
           CASE WHEN coalesce(trim(engine) IN ('', '–'), true) THEN 'engine' END,
           CASE WHEN coalesce(trim(drive) IN ('', '–'), true) THEN 'drive' END,
           CASE WHEN coalesce(milage IN ('', '–'), true) THEN 'milage' END,
           CASE WHEN price_usd IS NULL THEN 'price_usd' END], lambda x: x IS NOT NULL) AS reasons
FROM (@tokenized_checks@)
WHERE NOT is_valid
