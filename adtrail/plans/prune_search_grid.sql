WITH grid AS (
    SELECT CAST(y AS INTEGER) AS year, CAST(p * 10000 AS INTEGER) AS price_min, CAST(g AS INTEGER) AS page_num
    FROM range(1900, 2024) t1(y), range(0, 51) t2(p), range(1, 101) t3(g)
), ok AS (
    SELECT s.year, s.price_min, s.page_num, coalesce(len(s.links), 0) AS n
    FROM search_results AS s SEMI JOIN grid AS g
      ON g.year = s.year AND g.price_min = s.price_min AND g.page_num = s.page_num
    WHERE s.http_status = 200
), cut AS (
    SELECT year, price_min,
           min(CASE WHEN n = 0 THEN page_num WHEN n < 100 THEN page_num + 1 END) AS cutoff
    FROM ok GROUP BY year, price_min
), done AS (SELECT DISTINCT year, price_min, page_num FROM ok WHERE n > 0)
SELECT g.year, g.price_min, g.page_num,
       CAST(CASE WHEN d.year IS NOT NULL THEN 2 WHEN c.cutoff IS NOT NULL AND g.page_num >= c.cutoff THEN 1 ELSE 0 END
            AS INTEGER) AS state
FROM grid AS g
LEFT JOIN done AS d ON d.year = g.year AND d.price_min = g.price_min AND d.page_num = g.page_num
LEFT JOIN cut AS c ON c.year = g.year AND c.price_min = g.price_min
