-- Landed cards read back: normalised text plus run, model year and price band.
SELECT n.card_id, n.url, n.title, n.price_primary, n.price_history, n.options, n.vehicle_history, n.comment,
       n.location, n.labels, n.description, n.gallery, n.scrap_date, n.file_path,
       '2023-07-01-00-00-00' AS run,
       CASE WHEN regexp_full_match(substring(n.title, 1, 4), '[0-9]{4}')
            THEN CAST(substring(n.title, 1, 4) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(n.price_primary, '\$([0-9]{1,3}(,[0-9]{3}){0,2}|[0-9](,[0-9]{3}){3})')
            THEN CAST(CAST(floor(CAST(replace(replace(n.price_primary, '$', ''), ',', '') AS DECIMAL(10, 0)) / 10000)
                           * 10000 AS BIGINT) AS VARCHAR) || '-' ||
                 CAST(CAST(floor(CAST(replace(replace(n.price_primary, '$', ''), ',', '') AS DECIMAL(10, 0)) / 10000)
                           * 10000 + 9999 AS BIGINT) AS VARCHAR)
            ELSE 'Unknown' END AS price_range
FROM (@normalize_special_spaces@) AS n
