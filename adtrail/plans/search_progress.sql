SELECT count(*) AS total, count(*) FILTER (WHERE state = 0) AS "left",
       CAST(round(CAST(count(*) - count(*) FILTER (WHERE state = 0) AS DECIMAL(38, 10)) * 100
                  / CAST(count(*) AS DECIMAL(38, 10)), 3) AS DOUBLE) AS pct
FROM (@prune_search_grid@)
