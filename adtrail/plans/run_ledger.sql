SELECT process_log_id,
       CASE WHEN contains(lower(process_desc), 'finder') THEN 'finder'
            WHEN contains(lower(process_desc), 'scraper') THEN 'scraper' ELSE 'other' END AS kind,
       "user", host, start_date, end_date,
       CASE WHEN end_date IS NULL THEN 'crashed' ELSE 'finished' END AS state,
       CAST(trunc((epoch_us(end_date) - epoch_us(start_date)) / 1000000.0) AS BIGINT) AS duration_seconds
FROM process_log
