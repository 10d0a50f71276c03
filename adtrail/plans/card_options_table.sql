WITH g AS (
    SELECT card_id, scrap_date, unnest(options) AS o FROM (@tokenized_checks@) WHERE is_valid
)
SELECT card_id, o.category AS category, unnest(o.items) AS item, scrap_date,
       'autolot' AS source_id, TIMESTAMPTZ '2023-07-01 00:00:00+00' AS dl_loaded_date
FROM g
