SELECT url, card_id, scrap_date, price_usd, milage, year, vehicle, observations AS times_seen, first_seen
FROM (@latest_card_observation@)
