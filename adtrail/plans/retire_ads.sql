SELECT * FROM ads
WHERE ads_id NOT IN (SELECT ads_id FROM scrape_outcomes WHERE ad_status IN (1, -1))
