SELECT row_id, ads_id, ad_status, change_status_process_log_id, change_status_date AS valid_from,
       lead(change_status_date) OVER (PARTITION BY ads_id ORDER BY change_status_date, row_id) AS valid_to,
       lead(change_status_date) OVER (PARTITION BY ads_id ORDER BY change_status_date, row_id) IS NULL AS is_current
FROM ads_archive
