WITH u AS (
    SELECT ads_id, insert_date, change_status_date FROM ads
    UNION ALL SELECT ads_id, insert_date, change_status_date FROM ads_archive
), agg AS (
    SELECT ads_id, min(insert_date) AS inserted, max(change_status_date) AS last_change FROM u GROUP BY ads_id
), att AS (SELECT ads_id, count(*) AS attempts FROM ads_archive GROUP BY ads_id),
h AS (
    SELECT ads_id, ad_status FROM ads_archive
    QUALIFY row_number() OVER (PARTITION BY ads_id ORDER BY change_status_date DESC, row_id DESC) = 1
)
SELECT agg.ads_id, inserted, last_change, coalesce(att.attempts, 0) AS attempts,
       a.ads_id IS NULL AS retired,
       CASE WHEN a.ads_id IS NOT NULL THEN a.ad_status ELSE h.ad_status END AS final_status,
       CAST(trunc((epoch_us(last_change) - epoch_us(inserted)) / 3600000000.0) AS BIGINT) AS lifetime_hours
FROM agg LEFT JOIN ads AS a ON a.ads_id = agg.ads_id
LEFT JOIN att ON att.ads_id = agg.ads_id
LEFT JOIN h ON h.ads_id = agg.ads_id
