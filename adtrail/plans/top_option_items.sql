WITH g AS (
    SELECT unnest(options) AS o FROM (@tokenized_checks@) WHERE is_valid
), i AS (
    SELECT o.category AS category, unnest(o.items) AS item FROM g
), c AS (
    SELECT category, item, count(*) AS cards FROM i WHERE item IS NOT NULL GROUP BY category, item
)
SELECT category, item, cards, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY cards DESC, item) AS rank FROM c)
WHERE rank <= 5
