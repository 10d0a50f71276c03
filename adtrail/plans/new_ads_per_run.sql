WITH ids AS (SELECT ads_id FROM ads UNION SELECT ads_id FROM ads_archive),
h AS (
    SELECT ads_id, insert_process_log_id FROM ads_archive
    QUALIFY row_number() OVER (PARTITION BY ads_id ORDER BY row_id DESC) = 1
), per_ad AS (
    SELECT ids.ads_id, a.ads_id IS NOT NULL AS live,
           CASE WHEN a.ads_id IS NOT NULL THEN a.insert_process_log_id ELSE h.insert_process_log_id END AS run
    FROM ids LEFT JOIN ads AS a ON a.ads_id = ids.ads_id LEFT JOIN h ON h.ads_id = ids.ads_id
)
SELECT run AS insert_process_log_id, p.start_date AS run_start, count(*) AS ads,
       count(*) FILTER (WHERE live) AS live, count(*) FILTER (WHERE NOT live) AS retired
FROM per_ad LEFT JOIN process_log AS p ON p.process_log_id = per_ad.run
GROUP BY run, p.start_date
