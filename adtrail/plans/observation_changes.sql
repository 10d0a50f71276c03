WITH d AS (SELECT DISTINCT * FROM card_records WHERE url IS NOT NULL),
w AS (
    SELECT url, scrap_date,
           lag(scrap_date) OVER o AS prev_scrap_date,
           row_number() OVER o AS n,
           price_primary IS DISTINCT FROM lag(price_primary) OVER o AS c1,
           price_history IS DISTINCT FROM lag(price_history) OVER o AS c2,
           labels IS DISTINCT FROM lag(labels) OVER o AS c3,
           description IS DISTINCT FROM lag(description) OVER o AS c4,
           comment IS DISTINCT FROM lag(comment) OVER o AS c5,
           location IS DISTINCT FROM lag(location) OVER o AS c6,
           gallery IS DISTINCT FROM lag(gallery) OVER o AS c7,
           options IS DISTINCT FROM lag(options) OVER o AS c8
    FROM d
    WINDOW o AS (PARTITION BY url ORDER BY scrap_date NULLS FIRST, file_path)
)
SELECT url, scrap_date, prev_scrap_date,
       list_filter([CASE WHEN c1 THEN 'price_primary' END, CASE WHEN c2 THEN 'price_history' END,
                    CASE WHEN c3 THEN 'labels' END, CASE WHEN c4 THEN 'description' END,
                    CASE WHEN c5 THEN 'comment' END, CASE WHEN c6 THEN 'location' END,
                    CASE WHEN c7 THEN 'gallery' END, CASE WHEN c8 THEN 'options' END],
                   lambda x: x IS NOT NULL) AS changed
FROM w
WHERE n > 1
