SELECT count(*) > 0 AS remaining FROM (@due_ads_base@)
