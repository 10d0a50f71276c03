-- Every string value with U+00A0 and U+2009 replaced by a plain space.
SELECT replace(replace(file_path, chr(160), ' '), chr(8201), ' ') AS file_path,
       replace(replace(card_id, chr(160), ' '), chr(8201), ' ') AS card_id,
       replace(replace(url, chr(160), ' '), chr(8201), ' ') AS url,
       replace(replace(title, chr(160), ' '), chr(8201), ' ') AS title,
       replace(replace(price_primary, chr(160), ' '), chr(8201), ' ') AS price_primary,
       replace(replace(price_history, chr(160), ' '), chr(8201), ' ') AS price_history,
       list_transform(options, lambda o: CASE WHEN o IS NULL THEN NULL ELSE {
           'category': replace(replace(o.category, chr(160), ' '), chr(8201), ' '),
           'items': list_transform(o.items, lambda i: replace(replace(i, chr(160), ' '), chr(8201), ' '))} END)
           AS options,
       replace(replace(vehicle_history, chr(160), ' '), chr(8201), ' ') AS vehicle_history,
       replace(replace(comment, chr(160), ' '), chr(8201), ' ') AS comment,
       replace(replace(location, chr(160), ' '), chr(8201), ' ') AS location,
       replace(replace(labels, chr(160), ' '), chr(8201), ' ') AS labels,
       replace(replace(description, chr(160), ' '), chr(8201), ' ') AS description,
       list_transform(gallery, lambda g: replace(replace(g, chr(160), ' '), chr(8201), ' ')) AS gallery,
       scrap_date
FROM card_records
