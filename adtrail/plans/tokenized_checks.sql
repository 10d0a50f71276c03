-- Parsed cards plus derived type/engine/band columns and the validity flag.
SELECT
    t.*,
    CASE WHEN t.description IS NULL THEN NULL
         WHEN contains(t.transmission, 'IVT') THEN 'IVT'
         WHEN contains(t.transmission, 'CVT') THEN 'CVT'
         WHEN contains(t.transmission, 'DCT') THEN 'DCT'
         WHEN contains(t.transmission, 'DSG') THEN 'DSG'
         WHEN contains(t.transmission, 'Manual') OR contains(t.transmission, 'M/T') THEN 'Manual'
         WHEN contains(t.transmission, 'Automatic') OR contains(t.transmission, 'A/T') THEN 'Automatic'
         ELSE '' END AS transmission_type,
    CASE WHEN t.description IS NOT NULL
         THEN round(CAST(nullif(regexp_extract(t.engine, '([0-9]+(\.[0-9]+)?) ?L', 1), '') AS DOUBLE) * 1000)
         END AS engine_vol,
    CASE WHEN t.price_usd IS NULL THEN 'Unknown'
         ELSE CAST(CAST(floor(t.price_usd / 10000) * 10000 AS BIGINT) AS VARCHAR) || '-'
              || CAST(CAST(floor(t.price_usd / 10000) * 10000 + 9999 AS BIGINT) AS VARCHAR) END AS price_range,
    coalesce(trim(t.card_id) NOT IN ('', '–'), false)
      AND coalesce(trim(t.transmission) NOT IN ('', '–'), false)
      AND coalesce(trim(t.engine) NOT IN ('', '–'), false)
      AND coalesce(trim(t.drive) NOT IN ('', '–'), false)
      AND coalesce(t.milage NOT IN ('', '–'), false)
      AND t.price_usd IS NOT NULL AS is_valid
FROM (@tokenized_cards@) AS t
