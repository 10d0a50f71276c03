SELECT time_bucket(INTERVAL 1 DAY, scrap_date, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 1 DAY, scrap_date, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 DAY AS window_end,
       count(*) AS cards, count(*) FILTER (WHERE is_valid) AS valid
FROM (@tokenized_checks@)
WHERE scrap_date IS NOT NULL
GROUP BY 1, 2
