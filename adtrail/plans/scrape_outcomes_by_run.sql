SELECT o.process_log_id, count(*) AS attempts, count(DISTINCT ads_id) AS ads,
       count(*) FILTER (WHERE ad_status = 2) AS parsed, count(*) FILTER (WHERE ad_status = 1) AS delisted,
       count(*) FILTER (WHERE ad_status = -1) AS bad, count(*) - count(DISTINCT ads_id) AS repeated,
       CASE WHEN max(p.process_log_id) IS NULL THEN 'unknown' WHEN max(p.end_date) IS NULL THEN 'crashed'
            ELSE 'finished' END AS state
FROM scrape_outcomes AS o LEFT JOIN process_log AS p ON p.process_log_id = o.process_log_id
GROUP BY o.process_log_id
