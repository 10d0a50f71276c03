SELECT file_path, description, transmission, transmission_type, engine, engine_vol, fuel, mpg,
       milage, milage_unit, body, drive, color
FROM (@tokenized_checks@)
