-- Ads due at 2023-07-01 00:00 UTC with a 24-hour refresh age.
SELECT a.*, a.source_id || a.card_url AS url,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2023-07-01 00:00:00+00') - epoch_us(a.change_status_date)) / 3600000000.0)
            AS BIGINT) AS age_hours
FROM ads AS a
WHERE a.ad_status = 0
   OR (a.ad_status = 2 AND a.change_status_date IS NOT NULL
       AND trunc((epoch_us(TIMESTAMPTZ '2023-07-01 00:00:00+00') - epoch_us(a.change_status_date)) / 3600000000.0) > 24)
