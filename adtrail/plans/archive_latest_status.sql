WITH l AS (
    SELECT * FROM ads_archive
    QUALIFY row_number() OVER (PARTITION BY ads_id ORDER BY change_status_date DESC, row_id DESC) = 1
)
SELECT coalesce(a.ads_id, l.ads_id) AS ads_id,
       CASE WHEN a.ads_id IS NOT NULL THEN a.source_id ELSE l.source_id END AS source_id,
       CASE WHEN a.ads_id IS NOT NULL THEN a.card_url ELSE l.card_url END AS card_url,
       CASE WHEN a.ads_id IS NOT NULL THEN a.ad_group_id ELSE l.ad_group_id END AS ad_group_id,
       CASE WHEN a.ads_id IS NOT NULL THEN a.insert_process_log_id ELSE l.insert_process_log_id END AS insert_process_log_id,
       CASE WHEN a.ads_id IS NOT NULL THEN a.insert_date ELSE l.insert_date END AS insert_date,
       CASE WHEN a.ads_id IS NULL OR (l.ads_id IS NOT NULL AND (a.change_status_date IS NULL OR a.change_status_date < l.change_status_date))
            THEN l.change_status_process_log_id ELSE a.change_status_process_log_id END AS change_status_process_log_id,
       CASE WHEN a.ads_id IS NULL OR (l.ads_id IS NOT NULL AND (a.change_status_date IS NULL OR a.change_status_date < l.change_status_date))
            THEN l.ad_status ELSE a.ad_status END AS ad_status,
       CASE WHEN a.ads_id IS NULL OR (l.ads_id IS NOT NULL AND (a.change_status_date IS NULL OR a.change_status_date < l.change_status_date))
            THEN l.change_status_date ELSE a.change_status_date END AS change_status_date
FROM ads AS a FULL OUTER JOIN l ON a.ads_id = l.ads_id
