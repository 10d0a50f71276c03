-- Every card record with its parsed columns (DuckDB dialect).
-- Used as the common table "tokenized" by the card reports.
SELECT
    c.*,
    c.file_path AS input_file_name,
    CASE WHEN regexp_full_match(substring(c.title, 1, 4), '[0-9]{4}')
         THEN CAST(substring(c.title, 1, 4) AS INTEGER) END AS year,
    substring(c.title, 6) AS vehicle,
    CASE WHEN regexp_full_match(c.price_primary, '\$([0-9]{1,3}(,[0-9]{3}){0,2}|[0-9](,[0-9]{3}){3})')
         THEN CAST(replace(replace(c.price_primary, '$', ''), ',', '') AS DECIMAL(10, 0)) END AS price_usd,
    CASE WHEN contains(c.labels, 'Home Delivery') THEN 'Y' ELSE 'N' END AS home_delivery,
    CASE WHEN contains(c.labels, 'Virtual Appointments') THEN 'Y' ELSE 'N' END AS virtual_appointments,
    CASE WHEN contains(c.labels, 'Included warranty') THEN 'Y' ELSE 'N' END AS included_warranty,
    coalesce(regexp_extract(c.labels, 'VIN: ([^|]*)', 1), '') AS "VIN",
    CASE WHEN c.description IS NOT NULL THEN string_split(c.description, ', ')[2] END AS transmission,
    CASE WHEN c.description IS NOT NULL THEN string_split(c.description, ', ')[3] END AS engine,
    CASE WHEN c.description IS NOT NULL
         THEN split_part(string_split(c.description, ', ')[4], ' ', 1) END AS fuel,
    CASE WHEN c.description IS NOT NULL
         THEN coalesce(regexp_extract(string_split(c.description, ', ')[4], '\(([^(]*)\)$', 1), '') END AS mpg,
    CASE WHEN c.description IS NOT NULL
         THEN coalesce(regexp_extract(replace(split_part(string_split(c.description, ', ')[5], '|', 1), ' ', ''),
                                      '[0-9]+', 0), '') END AS milage,
    CASE WHEN c.description IS NOT NULL THEN 'mi.' END AS milage_unit,
    CASE WHEN strpos(string_split(c.description, ', ')[5], ' | ') > 0
         THEN substring(string_split(c.description, ', ')[5],
                        strpos(string_split(c.description, ', ')[5], ' | ') + 3) END AS body,
    CASE WHEN c.description IS NOT NULL THEN string_split(c.description, ', ')[6] END AS drive,
    CASE WHEN c.description IS NOT NULL THEN string_split(c.description, ', ')[7] END AS color,
    CASE WHEN trim(c.price_history) <> '' THEN string_split(trim(c.price_history), ' | ') END AS price_history_split,
    replace(c.file_path, 'scrapped_data/', 'archived_data/') AS source_file_name
FROM card_records AS c
