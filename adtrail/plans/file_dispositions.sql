SELECT file_path,
       CASE WHEN rejected = 0 THEN 'archive' ELSE 'bad_data' END AS action,
       CASE WHEN rejected = 0 THEN replace(file_path, 'scrapped_data/', 'archived_data/')
            ELSE replace(file_path, 'scrapped_data/', 'bad_data/') END AS target,
       rows, rejected
FROM (
    SELECT file_path, count(*) AS rows, count(*) FILTER (WHERE NOT is_valid) AS rejected
    FROM (@tokenized_checks@)
    GROUP BY file_path
)
