-- Per make of each listing's latest valid observation: listings with price cuts.
WITH latest AS (
    SELECT url, split_part(vehicle, ' ', 1) AS make FROM (@latest_card_observation@)
), drops AS (
    SELECT url, count(*) AS drops, sum(pct_change) AS pct_sum
    FROM (@price_change_events@)
    WHERE change < 0
    GROUP BY url
)
SELECT make, count(*) AS listings, count(d.url) AS dropped_listings, coalesce(sum(d.drops), 0) AS drops,
       sum(d.pct_sum) / sum(d.drops) AS avg_drop_pct,
       CAST(count(d.url) AS DOUBLE) / count(*) AS drop_share
FROM latest AS l LEFT JOIN drops AS d ON d.url = l.url
GROUP BY make
