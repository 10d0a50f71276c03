-- Main table: valid cards with four vehicle-history values (last repeat wins).
WITH v AS (
    SELECT *, list_filter(string_split(trim(coalesce(vehicle_history, '')), ' | '), lambda p: strpos(p, ': ') > 0) AS pieces
    FROM (@tokenized_checks@)
    WHERE is_valid
)
SELECT card_id, vehicle, year, price_usd, location, home_delivery, virtual_appointments, included_warranty,
       "VIN", transmission, transmission_type, engine, engine_vol, fuel, mpg, milage, milage_unit, body,
       drive, color,
       list_transform(list_filter(pieces, lambda p: trim(substring(p, 1, strpos(p, ': ') - 1)) = '1-owner vehicle'),
                      lambda p: trim(substring(p, strpos(p, ': ') + 2)))[-1] AS one_owner,
       list_transform(list_filter(pieces, lambda p: trim(substring(p, 1, strpos(p, ': ') - 1)) = 'Accidents or damage'),
                      lambda p: trim(substring(p, strpos(p, ': ') + 2)))[-1] AS accidents_or_damage,
       list_transform(list_filter(pieces, lambda p: trim(substring(p, 1, strpos(p, ': ') - 1)) = 'Clean title'),
                      lambda p: trim(substring(p, strpos(p, ': ') + 2)))[-1] AS clean_title,
       list_transform(list_filter(pieces, lambda p: trim(substring(p, 1, strpos(p, ': ') - 1)) = 'Personal use only'),
                      lambda p: trim(substring(p, strpos(p, ': ') + 2)))[-1] AS personal_use_only,
       comment, scrap_date, 'autolot' AS source_id, TIMESTAMPTZ '2023-07-01 00:00:00+00' AS dl_loaded_date
FROM v
