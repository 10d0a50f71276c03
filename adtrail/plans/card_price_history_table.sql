WITH e AS (
    SELECT card_id, scrap_date, unnest(price_history_split) AS entry FROM (@tokenized_checks@) WHERE is_valid
), p AS (
    SELECT card_id, scrap_date,
           split_part(entry, ': ', 1) AS d,
           CASE WHEN strpos(entry, ': ') > 0 THEN substring(entry, strpos(entry, ': ') + 2) END AS pr
    FROM e
)
SELECT card_id,
       CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
            THEN CAST(try_strptime('20' || split_part(d, '/', 3) || '-' || lpad(split_part(d, '/', 1), 2, '0')
                                   || '-' || lpad(split_part(d, '/', 2), 2, '0'), '%Y-%m-%d') AS DATE) END AS date,
       CASE WHEN regexp_full_match(pr, '\$([0-9]{1,3}(,[0-9]{3}){0,2}|[0-9](,[0-9]{3}){3})')
            THEN CAST(replace(replace(pr, '$', ''), ',', '') AS DECIMAL(10, 0)) END AS price,
       scrap_date, 'autolot' AS source_id, TIMESTAMPTZ '2023-07-01 00:00:00+00' AS dl_loaded_date
FROM p
