SELECT m.*, CASE WHEN price_usd IS NULL THEN 'Unknown'
         ELSE CAST(CAST(floor(price_usd / 10000) * 10000 AS BIGINT) AS VARCHAR) || '-'
              || CAST(CAST(floor(price_usd / 10000) * 10000 + 9999 AS BIGINT) AS VARCHAR) END AS price_range
FROM (@card_batch_etl@) AS m
