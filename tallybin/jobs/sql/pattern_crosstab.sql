-- uses: year_usage
WITH grouped AS (
    SELECT segment AS own, unnest(['all', 'category', 'abc']) AS dimension,
        unnest(['all', category, abc]) AS group_name
    FROM year_usage
)
SELECT dimension, group_name, segment, count(*) FILTER (own = segment) AS item_count,
    item_count / count(*) AS item_share
FROM (SELECT *, unnest(['smooth', 'erratic', 'lumpy', 'intermittent']) AS segment FROM grouped)
GROUP BY 1, 2, 3
