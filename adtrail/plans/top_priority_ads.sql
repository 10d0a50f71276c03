WITH s AS (
    SELECT ads_id, url, coalesce(CAST(ad_status AS DOUBLE) / (1 + CAST(age_hours AS DOUBLE)), 0.0) AS score
    FROM (@due_ads_base@)
)
SELECT ads_id, url, score, CAST(row_number() OVER (ORDER BY score, ads_id) AS INTEGER) AS rank
FROM s
QUALIFY rank <= 10
