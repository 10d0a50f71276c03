SELECT ads_id, url, ad_group_id, ad_status, age_hours FROM (@due_ads_base@)
