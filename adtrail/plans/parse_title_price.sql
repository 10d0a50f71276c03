SELECT file_path, title, year, vehicle, price_primary, price_usd, price_range
FROM (@tokenized_checks@)
