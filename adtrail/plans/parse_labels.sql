SELECT file_path, labels, home_delivery, virtual_appointments, included_warranty, "VIN"
FROM (@tokenized_checks@)
