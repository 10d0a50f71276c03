WITH p AS (
    SELECT ads_id, arg_max(process_log_id, (attempted_at, process_log_id)) AS run, max(attempted_at) AS at
    FROM scrape_outcomes WHERE ad_status = 2 GROUP BY ads_id
)
SELECT a.ads_id, a.source_id, a.card_url, a.ad_group_id, a.insert_process_log_id, a.insert_date,
       CASE WHEN p.ads_id IS NOT NULL THEN p.run ELSE a.change_status_process_log_id END AS change_status_process_log_id,
       CASE WHEN p.ads_id IS NOT NULL THEN 2 ELSE a.ad_status END AS ad_status,
       CASE WHEN p.ads_id IS NOT NULL THEN p.at ELSE a.change_status_date END AS change_status_date
FROM ads AS a LEFT JOIN p ON a.ads_id = p.ads_id
