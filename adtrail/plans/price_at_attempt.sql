WITH v AS (SELECT url, scrap_date, file_path, price_usd FROM (@tokenized_checks@) WHERE is_valid AND url IS NOT NULL),
o AS (
    SELECT o.*, row_number() OVER () AS rid, a.source_id || a.card_url AS url
    FROM scrape_outcomes AS o LEFT JOIN ads AS a ON a.ads_id = o.ads_id
), m AS (
    SELECT o.rid, arg_max(v.scrap_date, (v.scrap_date, v.file_path)) AS scrap_date,
           arg_max(v.price_usd, (v.scrap_date, v.file_path)) AS price_usd
    FROM o JOIN v ON v.url = o.url AND v.scrap_date <= o.attempted_at
    GROUP BY o.rid
)
SELECT o.ads_id, o.process_log_id, o.attempted_at, o.ad_status, m.scrap_date, m.price_usd
FROM o LEFT JOIN m ON m.rid = o.rid
