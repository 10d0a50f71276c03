WITH r AS (
    SELECT file_path, card_id, scrap_date,
           CAST(try_strptime(regexp_extract(file_path, 'json/([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})(/|$)', 1)
                             || ' +0000', '%Y-%m-%d-%H-%M-%S %z') AS TIMESTAMPTZ) AS run_time
    FROM card_records
)
SELECT file_path, card_id, scrap_date, run_time,
       CAST(floor(epoch_us(run_time - scrap_date) / 3600000000) AS BIGINT) AS lag_hours
FROM r
WHERE run_time IS NOT NULL AND run_time > scrap_date + INTERVAL 24 HOUR
