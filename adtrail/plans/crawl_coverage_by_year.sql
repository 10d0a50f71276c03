SELECT year, count(*) FILTER (WHERE state = 2) AS done, count(*) FILTER (WHERE state = 1) AS skipped,
       count(*) FILTER (WHERE state = 0) AS pending,
       CAST(count(*) FILTER (WHERE state > 0) AS DOUBLE) / count(*) * 100 AS pct_finished
FROM (@prune_search_grid@)
GROUP BY year
