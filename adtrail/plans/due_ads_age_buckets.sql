SELECT ad_status,
       CASE WHEN age_hours IS NULL THEN 'new' WHEN age_hours <= 48 THEN '25-48h' WHEN age_hours <= 168 THEN '49-168h'
            WHEN age_hours <= 720 THEN '169-720h' ELSE '>720h' END AS bucket,
       count(*) AS ads, max(age_hours) AS oldest_hours
FROM (@due_ads_base@)
GROUP BY ALL
