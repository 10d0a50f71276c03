SELECT card_id, vehicle, year, price_usd, "VIN", scrap_date, source_id, dl_loaded_date FROM (@card_batch_etl@)
