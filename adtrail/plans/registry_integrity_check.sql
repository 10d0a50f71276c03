SELECT 'ads' AS "table", ads_id AS id, 'missing_group' AS problem FROM ads
WHERE ad_group_id IS NOT NULL AND ad_group_id NOT IN (SELECT ad_group_id FROM ad_groups)
UNION ALL
SELECT 'ads', ads_id, 'missing_insert_run' FROM ads
WHERE insert_process_log_id IS NOT NULL AND insert_process_log_id NOT IN (SELECT process_log_id FROM process_log)
UNION ALL
SELECT 'ads', ads_id, 'missing_change_run' FROM ads
WHERE change_status_process_log_id IS NOT NULL
  AND change_status_process_log_id NOT IN (SELECT process_log_id FROM process_log)
UNION ALL
SELECT 'ads', a.ads_id, 'duplicate_url' FROM ads AS a
WHERE (SELECT count(*) FROM ads AS b WHERE b.source_id = a.source_id AND b.card_url = a.card_url) > 1
UNION ALL
SELECT 'ads_archive', row_id, 'missing_group' FROM ads_archive
WHERE ad_group_id IS NOT NULL AND ad_group_id NOT IN (SELECT ad_group_id FROM ad_groups)
UNION ALL
SELECT 'ads_archive', row_id, 'missing_change_run' FROM ads_archive
WHERE change_status_process_log_id IS NOT NULL
  AND change_status_process_log_id NOT IN (SELECT process_log_id FROM process_log)
UNION ALL
SELECT 'ad_groups', ad_group_id, 'missing_run' FROM ad_groups
WHERE process_log_id IS NOT NULL AND process_log_id NOT IN (SELECT process_log_id FROM process_log)
