WITH u AS (
    SELECT url, fetched_at,
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1) AS host,
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path
    FROM fetched_pages
), s AS (
    SELECT url, fetched_at,
           CASE WHEN host = 'www.autolot.example' AND starts_with(path, '/vehicledetail/') THEN 'US'
                WHEN host = 'cars.avtoplac.example' AND regexp_matches(path, '[0-9]$') THEN 'BY' END AS site
    FROM u
)
SELECT url, fetched_at, site,
       translate(CASE WHEN site = 'US' THEN split_part(url, '?', 1) ELSE url END, '/.:', '---') AS slug,
       CASE WHEN site = 'BY' THEN string_split(translate(url, '/.:', '---'), '-')[-1] END AS card_id,
       contains(url, '?') AS has_query
FROM s
WHERE site IS NOT NULL
